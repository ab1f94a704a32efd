SELECT
    track_id,
    year(listen_date)::INT AS year,
    month(listen_date)::INT AS month,
    day(listen_date)::INT AS day,
    count(*)::INT AS total_listens
FROM engaged_sessions
GROUP BY track_id, listen_date, location_id, device
ORDER BY listen_date
