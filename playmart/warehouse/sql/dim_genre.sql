SELECT DISTINCT genre_name AS genre_id, genre_name FROM genre_mentions
