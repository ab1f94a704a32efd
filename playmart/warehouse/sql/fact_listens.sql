-- All columns but the two surrogate keys, whose values are free.
SELECT
    session_id::VARCHAR AS session_id, f.user_id, valid_from AS user_valid_from, track_id, date_key,
    device AS device_type, f.location_id, listen_duration
FROM listen_facts f
ASOF JOIN user_versions v ON v.user_id = f.user_id AND ready_at >= valid_from
