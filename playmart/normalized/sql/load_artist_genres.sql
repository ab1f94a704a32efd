SELECT artist_id, genre_name AS genre_id FROM artist_genres
