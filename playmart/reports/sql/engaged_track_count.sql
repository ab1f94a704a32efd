SELECT count(DISTINCT track_id) AS unique_tracks_count FROM engaged_sessions
