-- The rows of each warehouse table after one refresh per load.
SELECT 'dim_artist' AS table_name, count(DISTINCT artist_id) AS row_count FROM catalog_rows
UNION ALL SELECT 'dim_genre', count(DISTINCT genre_name) FROM genre_mentions
UNION ALL SELECT 'bridge_artist_genre', count(*) FROM artist_genres
UNION ALL SELECT 'dim_album', count(*) FROM album_artists
UNION ALL SELECT 'dim_track', count(*) FROM main_albums
UNION ALL SELECT 'dim_location', count(*) FROM first_locations
UNION ALL SELECT 'dim_device', count(DISTINCT [device]) FROM sessions
UNION ALL SELECT 'dim_date', count(DISTINCT listen_date) FROM sessions
UNION ALL SELECT 'dim_user', count(*) FROM user_versions
UNION ALL SELECT 'fact_listens', count(*) FROM listen_facts
UNION ALL
SELECT 'fact_track_engagement', count(DISTINCT (track_id, date_key, location_id, device))
FROM engaged_sessions
