SELECT
    s.track_id,
    s.listen_date,
    count(*) AS normalized_listens,
    count(e.date_key) AS warehouse_listens,
    count(*) - count(e.date_key) AS missing
FROM sessions s LEFT JOIN engaged_sessions e USING (session_id)
GROUP BY s.track_id, s.listen_date
HAVING missing > 0
