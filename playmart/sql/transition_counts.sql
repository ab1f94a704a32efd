-- How often each other track was a user's next play within half an hour.
SELECT track_id, next_track_id, count(*) AS transitions
FROM (
    SELECT
        track_id,
        lead(track_id) OVER timeline AS next_track_id,
        lead(start_session_time) OVER timeline - start_session_time AS pause
    FROM timed_plays
    WHERE track_id IS NOT NULL
    WINDOW timeline AS (PARTITION BY user_id ORDER BY start_session_time, session_id)
)
WHERE track_id <> next_track_id AND pause <= INTERVAL 30 MINUTE
GROUP BY ALL
