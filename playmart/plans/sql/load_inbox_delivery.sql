WITH limits(feed, table_name, numeric_id, lengths) AS (
    VALUES
        ('catalog', 'catalog_feed', false, [50, 100, 50, NULL, NULL, NULL, 100, 50, NULL, 100, 100]),
        ('users', 'user_feed', false, [50, 100, 1]),
        ('sessions', 'session_feed', true, [NULL, 50, NULL, 50, 50]),
        ('locations', 'location_feed', true, [NULL, 50])
), checked AS (
    SELECT
        feed, table_name, file_name,
        if(numeric_id, try_cast(field[1] AS BIGINT)::VARCHAR, field[1]) AS key_value,
        reason IS NULL
            AND len([i FOR i IN range(1, 12) IF length(field[i]) > lengths[i]]) = 0 AS sound
    FROM parsed_records JOIN limits USING (feed)
), files AS (
    SELECT
        feed, file_name, count(sound) AS records,
        count(DISTINCT key_value) FILTER (sound) = count(sound) AS accepted
    FROM (SELECT DISTINCT feed, file_name FROM inbox_records SEMI JOIN limits USING (feed))
    LEFT JOIN checked USING (feed, file_name)
    GROUP BY feed, file_name
), new_ids AS (
    SELECT feed, key_value, min(file_name) AS file_name
    FROM checked JOIN files USING (feed, file_name)
    ANTI JOIN delivered_rows USING (table_name, key_value)
    WHERE accepted
    GROUP BY ALL
)
SELECT feed, file_name, records, accepted, count(key_value) AS inserted
FROM files LEFT JOIN new_ids USING (feed, file_name)
GROUP BY ALL
