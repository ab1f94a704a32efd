SELECT table_name, loaded_at, key_value, count(*) AS row_count, count(DISTINCT variant) AS variants
FROM delivered_rows
GROUP BY ALL
HAVING key_value IS NULL OR row_count > 1
