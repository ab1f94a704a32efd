SELECT album_id, min(artist_id) AS artist_id
FROM track_albums JOIN track_artists USING (track_id)
GROUP BY album_id
