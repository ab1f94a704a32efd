SELECT DISTINCT genre_name FROM genre_mentions
