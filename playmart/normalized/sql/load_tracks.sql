SELECT track_id, song_title, popularity, duration_ms FROM first_tracks
