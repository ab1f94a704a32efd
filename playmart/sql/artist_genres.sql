SELECT DISTINCT artist_id, genre_name FROM genre_mentions WHERE artist_id IS NOT NULL
