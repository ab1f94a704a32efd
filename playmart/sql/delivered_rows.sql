-- The rows of all feeds by key. Rows of a key have the same variant if their values are the same,
-- and a lower one if they sort first.
SELECT
    'catalog_feed' AS table_name, loaded_at, track_id AS key_value,
    dense_rank() OVER (
        PARTITION BY track_id
        ORDER BY song_title, album_id, release_date_x, popularity, duration_ms, album_title,
            artist_id, release_date_y, artist_name, genres
    ) AS variant
FROM catalog_feed
UNION ALL
SELECT
    'user_feed', loaded_at, user_id,
    dense_rank() OVER (PARTITION BY user_id ORDER BY username, gender, birthdate, location)
FROM user_feed
UNION ALL
SELECT
    'session_feed', loaded_at, session_id::VARCHAR,
    dense_rank() OVER (
        PARTITION BY session_id
        ORDER BY user_id, start_session_time, device, track_id, listen_duration, location_id
    )
FROM session_feed
UNION ALL
SELECT
    'location_feed', loaded_at, location_id::VARCHAR,
    dense_rank() OVER (PARTITION BY location_id ORDER BY country)
FROM location_feed
