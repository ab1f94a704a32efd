SELECT device AS device_type, count(*) AS usage_count
FROM listen_facts
GROUP BY ALL
ORDER BY usage_count DESC
