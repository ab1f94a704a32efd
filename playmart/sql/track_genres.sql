SELECT DISTINCT track_id, genre_name FROM track_artists JOIN artist_genres USING (artist_id)
