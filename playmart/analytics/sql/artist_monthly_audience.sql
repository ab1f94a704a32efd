WITH visits AS (
    SELECT artist_id, user_id, date_trunc('month', listen_date)::DATE AS month, count(*) AS listens
    FROM sessions JOIN track_artists USING (track_id)
    WHERE listen_date IS NOT NULL
    GROUP BY ALL
), followed AS (
    SELECT *, lag(month) OVER (PARTITION BY artist_id, user_id ORDER BY month) AS earlier FROM visits
)
SELECT
    artist_id,
    month,
    sum(listens)::BIGINT AS listens,
    count(user_id) AS listeners,
    count(user_id) FILTER (earlier IS NULL) AS new_listeners,
    count(user_id) FILTER (earlier = month - INTERVAL 1 MONTH) AS kept_listeners
FROM followed
GROUP BY ALL
