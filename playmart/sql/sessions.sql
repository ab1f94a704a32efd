-- Each session as first delivered.
SELECT *, start_session_time::DATE AS listen_date
FROM session_feed
WHERE session_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY session_id
    ORDER BY loaded_at, user_id, start_session_time, device, track_id, listen_duration, location_id
) = 1
