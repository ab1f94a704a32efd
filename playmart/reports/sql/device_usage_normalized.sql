SELECT device, count(*) AS usage_count FROM sessions GROUP BY ALL ORDER BY usage_count DESC
