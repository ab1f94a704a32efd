SELECT track_id, album_id FROM track_albums
