SELECT 'daily_listens_normalized' AS report, count(DISTINCT (track_id, listen_date)) AS row_count
FROM sessions
UNION ALL
SELECT 'daily_listens_warehouse', count(DISTINCT (track_id, date_key, location_id, device))
FROM engaged_sessions
UNION ALL SELECT 'device_usage_normalized', count(DISTINCT [device]) FROM sessions
UNION ALL SELECT 'device_usage_warehouse', count(DISTINCT device) FROM listen_facts
UNION ALL SELECT 'genre_time_normalized', count(DISTINCT genre_name) FROM session_genres
UNION ALL SELECT 'genre_time_warehouse', count(DISTINCT genre_name) FROM fact_genres
