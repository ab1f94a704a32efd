-- One row per run of a user's plays without a pause of over half an hour.
WITH paused AS (
    SELECT
        *,
        start_session_time - lag(start_session_time) OVER timeline > INTERVAL 30 MINUTE AS breaks
    FROM timed_plays
    WINDOW timeline AS (PARTITION BY user_id ORDER BY start_session_time)
), numbered AS (
    SELECT *, 1 + count(*) FILTER (breaks) OVER timeline AS sitting_no
    FROM paused
    WINDOW timeline AS (PARTITION BY user_id ORDER BY start_session_time)
)
SELECT
    user_id,
    sitting_no::INT AS sitting_no,
    min(start_session_time) AS first_start,
    max(start_session_time) AS last_start,
    count(*) AS listens,
    count(DISTINCT track_id) AS tracks,
    sum(listen_duration)::BIGINT AS total_duration
FROM numbered
GROUP BY ALL
