SELECT track_id, listen_date, count(*) AS listen_count
FROM sessions
GROUP BY ALL
ORDER BY listen_date, listen_count DESC
