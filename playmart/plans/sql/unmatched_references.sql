-- The warehouse's other references are matched by construction.
WITH groups AS (
    SELECT DISTINCT track_id, date_key, location_id, device FROM engaged_sessions
), findings(table_name, column_name, violations) AS (
    SELECT 'dim_user', 'location_id', count(location_id)
    FROM first_users ANTI JOIN first_locations USING (location_id)
    UNION ALL
    SELECT 'fact_listens', 'track_id', count(track_id)
    FROM listen_facts ANTI JOIN main_albums USING (track_id)
    UNION ALL
    SELECT 'fact_track_engagement', 'location_id', count(*)
    FROM groups ANTI JOIN first_locations USING (location_id)
)
SELECT * FROM findings WHERE violations > 0
