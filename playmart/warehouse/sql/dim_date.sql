SELECT DISTINCT
    strftime(listen_date, '%Y%m%d')::INT AS date_key,
    year(listen_date)::INT AS year,
    month(listen_date)::INT AS month,
    day(listen_date)::INT AS day
FROM sessions
WHERE listen_date IS NOT NULL
