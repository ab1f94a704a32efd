SELECT track_id, min(album_id) AS album_id FROM track_albums GROUP BY track_id
