SELECT *, start_session_time AS starts, start_session_time + to_seconds(listen_duration) AS ends
FROM sessions
WHERE start_session_time IS NOT NULL AND listen_duration > 0
