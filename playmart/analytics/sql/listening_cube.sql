SELECT
    grouping(month, country, device)::INT AS rolled_up,
    month,
    country,
    device,
    count(*) AS listens,
    count(DISTINCT user_id) AS listeners,
    sum(listen_duration)::BIGINT AS total_duration
FROM (SELECT *, date_trunc('month', listen_date)::DATE AS month FROM sessions)
LEFT JOIN first_locations USING (location_id)
GROUP BY CUBE (month, country, device)
HAVING listens > 0
