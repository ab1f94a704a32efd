WITH counted AS (
    SELECT
        *,
        count(track_id) OVER (PARTITION BY user_id, track_id) AS on_track,
        count(device) OVER (PARTITION BY user_id, device) AS on_device,
        listen_date - dense_rank() OVER (PARTITION BY user_id ORDER BY listen_date)::INT AS anchor
    FROM timed_plays
), streaks AS (
    SELECT *, count(DISTINCT listen_date) OVER (PARTITION BY user_id, anchor) AS streak FROM counted
)
SELECT
    user_id,
    count(*) AS listens,
    count(DISTINCT track_id) AS tracks,
    sum(listen_duration)::BIGINT AS total_duration,
    count(DISTINCT listen_date) AS active_days,
    max(streak) AS longest_streak,
    first(track_id ORDER BY on_track DESC, track_id) AS top_track,
    first(device ORDER BY on_device DESC, device) AS top_device
FROM streaks
GROUP BY user_id
