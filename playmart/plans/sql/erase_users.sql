WITH departed AS (
    SELECT user_id FROM first_users
    EXCEPT SELECT user_id FROM user_feed WHERE loaded_at = (SELECT max(loaded_at) FROM user_feed)
), marked AS (
    SELECT
        *,
        coalesce(user_id IN (SELECT user_id FROM departed), false) AS erased,
        session_id IN (SELECT session_id FROM listen_facts) AS is_fact,
        session_id IN (SELECT session_id FROM engaged_sessions) AS engaged,
        (track_id, location_id, device) AS grain
    FROM sessions
)
SELECT
    strftime(start_session_time, '%Y%m%d')::INT AS date_key,
    count(*) FILTER (erased) AS erased_sessions,
    count(*) FILTER (NOT erased) AS sessions,
    count(*) FILTER (is_fact AND NOT erased) AS facts,
    count(DISTINCT grain) FILTER (engaged AND NOT erased) AS engagement_rows,
    count(*) FILTER (engaged AND NOT erased) AS total_listens,
    count(DISTINCT (grain, user_id)) FILTER (engaged AND NOT erased AND user_id IS NOT NULL) AS unique_users
FROM marked
GROUP BY ALL
