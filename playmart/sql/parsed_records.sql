-- The waiting records with their unquoted fields and what, if anything, is wrong with them.
WITH layouts(feed, width, typed) AS (
    VALUES
        ('catalog', 11, [(5, 'popularity', 'int'), (6, 'duration_ms', 'int')]),
        ('users', 5, [(4, 'birthdate', 'date'), (5, 'location', 'bigint')]),
        ('locations', 2, [(1, 'location_id', 'bigint')]),
        ('sessions', 7, [
            (1, 'session_id', 'bigint'), (3, 'start_session_time', 'timestamp'),
            (6, 'listen_duration', 'int'), (7, 'location_id', 'bigint')
        ])
), split AS (
    SELECT
        feed, file_name, record_no, width, typed,
        [
            if(piece LIKE '"%', replace(piece[2:-2], '""', '"'), nullif(piece, ''))
            FOR piece IN regexp_extract_all(csv_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1)
        ] AS field
    FROM inbox_records JOIN layouts USING (feed)
    WHERE record_no <> 1
), bad_values AS (
    SELECT file_name, record_no, arg_min(slot[2], slot[1]) AS column_name
    FROM (SELECT *, field[slot[1]] AS text FROM (SELECT *, unnest(typed) AS slot FROM split))
    WHERE text IS NOT NULL AND NOT CASE slot[3]
        WHEN 'int' THEN regexp_full_match(text, '[+-]?\d+') AND try_cast(text AS INT) IS NOT NULL
        WHEN 'bigint' THEN regexp_full_match(text, '[+-]?\d+')
            AND try_cast(text AS BIGINT) IS NOT NULL
        WHEN 'date' THEN regexp_full_match(text, '\d{4}-\d\d-\d\d')
            AND text >= '0001' AND try_cast(text AS DATE) IS NOT NULL
        ELSE regexp_full_match(text, '\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?')
            AND text >= '0001' AND try_cast(text AS TIMESTAMP) IS NOT NULL
    END
    GROUP BY ALL
)
SELECT
    feed, file_name, record_no, field,
    CASE
        WHEN len(field) <> width THEN 'field_count'
        WHEN column_name IS NOT NULL THEN 'bad_value'
    END AS reason,
    if(len(field) = width, column_name, NULL) AS column_name
FROM split LEFT JOIN bad_values USING (file_name, record_no)
