SELECT * FROM sessions WHERE user_id IS NOT NULL AND start_session_time IS NOT NULL
