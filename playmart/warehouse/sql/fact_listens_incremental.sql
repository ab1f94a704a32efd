-- A complete content lands in the first run that has it; one with a null lands in every run.
WITH runs AS (
    SELECT loaded_at AS run_at FROM session_feed
    UNION SELECT loaded_at FROM user_feed
    UNION SELECT loaded_at FROM location_feed
), candidates AS (
    SELECT * FROM listen_facts JOIN runs ON run_at >= ready_at
)
SELECT
    run_at, c.user_id, valid_from AS user_valid_from, track_id, date_key, device AS device_type,
    c.location_id, listen_duration
FROM candidates c
ASOF JOIN user_versions v ON v.user_id = c.user_id AND run_at >= valid_from
QUALIFY track_id IS NULL OR listen_duration IS NULL OR run_at = min(run_at) OVER (
    PARTITION BY c.user_id, valid_from, track_id, date_key, device, c.location_id, listen_duration
)
