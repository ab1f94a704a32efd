SELECT track_id, artist_id FROM track_artists
