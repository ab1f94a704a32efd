-- Each listen fact once per genre of its album's artist.
SELECT genre_name, listen_duration
FROM listen_facts
JOIN main_albums USING (track_id)
JOIN album_artists USING (album_id)
JOIN artist_genres USING (artist_id)
