WITH devices AS (
    SELECT device, row_number() OVER (ORDER BY device)::INT AS device_id
    FROM sessions
    GROUP BY device
)
SELECT
    track_id,
    date_key,
    count(*)::INT AS total_listens,
    round(avg(listen_duration))::INT AS avg_listen_duration,
    sum(listen_duration)::BIGINT AS total_listen_duration,
    count(DISTINCT user_id)::INT AS unique_users,
    track_age_in_2024,
    location_id,
    device_id
FROM engaged_sessions JOIN devices USING (device)
GROUP BY ALL
