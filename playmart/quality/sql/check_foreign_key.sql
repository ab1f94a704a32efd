WITH refs(table_name, column_name, parent, value, loaded_at) AS (
    SELECT 'session_feed', 'user_id', 'user_feed', user_id, loaded_at FROM session_feed
    UNION ALL
    SELECT 'session_feed', 'track_id', 'catalog_feed', track_id, loaded_at FROM session_feed
    UNION ALL
    SELECT 'session_feed', 'location_id', 'location_feed', location_id::VARCHAR, loaded_at FROM session_feed
    UNION ALL
    SELECT 'user_feed', 'location', 'location_feed', location::VARCHAR, loaded_at FROM user_feed
), arrivals(parent, value, parent_loaded_at) AS (
    SELECT table_name, key_value, min(loaded_at) FROM delivered_rows GROUP BY ALL
)
SELECT table_name, column_name, value AS missing_value, count(*) AS orphan_rows, parent_loaded_at
FROM refs LEFT JOIN arrivals USING (parent, value)
WHERE value IS NOT NULL AND (parent_loaded_at IS NULL OR parent_loaded_at > loaded_at)
GROUP BY ALL
