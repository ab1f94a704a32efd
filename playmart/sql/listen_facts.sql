-- The sessions that become listen facts, with the load at which they do.
SELECT
    s.*,
    strftime(start_session_time, '%Y%m%d')::INT AS date_key,
    greatest(s.loaded_at, u.loaded_at, l.loaded_at) AS ready_at
FROM sessions s
JOIN first_users u ON u.user_id = s.user_id
JOIN first_locations l ON l.location_id = s.location_id
WHERE start_session_time IS NOT NULL AND device IS NOT NULL
