WITH rules(table_name, column_name, rule, max_length) AS (
    VALUES
        ('catalog_feed', 'track_id', 'required', NULL),
        ('catalog_feed', 'album_id', 'required', NULL),
        ('catalog_feed', 'artist_id', 'required', NULL),
        ('catalog_feed', 'track_id', 'max_length', 50),
        ('catalog_feed', 'album_id', 'max_length', 50),
        ('catalog_feed', 'artist_id', 'max_length', 50),
        ('catalog_feed', 'song_title', 'max_length', 100),
        ('catalog_feed', 'album_title', 'max_length', 100),
        ('catalog_feed', 'artist_name', 'max_length', 100),
        ('catalog_feed', 'genres', 'max_length', 100),
        ('user_feed', 'user_id', 'required', NULL),
        ('user_feed', 'user_id', 'max_length', 50),
        ('user_feed', 'username', 'max_length', 100),
        ('user_feed', 'gender', 'max_length', 1),
        ('session_feed', 'session_id', 'required', NULL),
        ('session_feed', 'user_id', 'max_length', 50),
        ('session_feed', 'device', 'max_length', 50),
        ('session_feed', 'track_id', 'max_length', 50),
        ('location_feed', 'location_id', 'required', NULL),
        ('location_feed', 'country', 'max_length', 50)
), cells(table_name, column_name, value) AS (
    SELECT 'catalog_feed', * FROM (SELECT COLUMNS(*)::VARCHAR FROM catalog_feed)
    UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'user_feed', * FROM (SELECT COLUMNS(*)::VARCHAR FROM user_feed)
    UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'session_feed', * FROM (SELECT COLUMNS(*)::VARCHAR FROM session_feed)
    UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'location_feed', * FROM (SELECT COLUMNS(*)::VARCHAR FROM location_feed)
    UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(*)))
)
SELECT
    r.table_name,
    r.column_name,
    rule,
    count(c.column_name) FILTER (
        if(rule = 'required', value IS NULL, length(value) > max_length)
    ) AS violations
FROM rules r LEFT JOIN cells c ON c.table_name = r.table_name AND c.column_name = r.column_name
GROUP BY ALL
