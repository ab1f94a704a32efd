-- The fact is recomputed in full for each load and compared with the one before.
WITH runs AS (
    SELECT loaded_at AS run_at FROM session_feed UNION SELECT loaded_at FROM catalog_feed
), listed AS (
    SELECT track_id, min(loaded_at) AS listed_at FROM catalog_rows WHERE album_id IS NOT NULL GROUP BY ALL
), states AS (
    SELECT
        run_at,
        (track_id, date_key, location_id, device) AS grain,
        count(*) AS listens,
        (count(*), count(DISTINCT user_id), sum(listen_duration), round(avg(listen_duration))) AS measures
    FROM engaged_sessions
    JOIN listed USING (track_id)
    JOIN runs ON run_at >= greatest(loaded_at, listed_at)
    GROUP BY run_at, track_id, date_key, location_id, device
), compared AS (
    SELECT *, lag(measures) OVER (PARTITION BY grain ORDER BY run_at) AS earlier FROM states
)
SELECT
    run_at AS loaded_at,
    count(listens) FILTER (earlier IS NULL) AS inserted,
    count(earlier) FILTER (earlier IS DISTINCT FROM measures) AS updated,
    count(earlier) FILTER (earlier IS NOT DISTINCT FROM measures) AS unchanged,
    coalesce(sum(listens), 0)::BIGINT AS total_listens
FROM runs LEFT JOIN compared USING (run_at)
GROUP BY run_at
