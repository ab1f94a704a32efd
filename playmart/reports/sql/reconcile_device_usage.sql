WITH fates AS (
    SELECT
        device,
        CASE
            WHEN start_session_time IS NULL THEN 'no_time'
            WHEN device IS NULL THEN 'no_device'
            WHEN u.user_id IS NULL THEN 'no_user'
            WHEN l.location_id IS NULL THEN 'no_location'
        END AS fate
    FROM sessions s
    LEFT JOIN first_users u ON u.user_id = s.user_id
    LEFT JOIN first_locations l ON l.location_id = s.location_id
)
SELECT
    device,
    count(*) AS sessions,
    count(*) FILTER (fate = 'no_time') AS no_time,
    count(*) FILTER (fate = 'no_device') AS no_device,
    count(*) FILTER (fate = 'no_user') AS no_user,
    count(*) FILTER (fate = 'no_location') AS no_location,
    count(*) FILTER (fate IS NULL) AS facts
FROM fates
GROUP BY device
