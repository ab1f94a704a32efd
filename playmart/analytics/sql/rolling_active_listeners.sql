WITH active AS (SELECT DISTINCT user_id, listen_date AS day FROM timed_plays)
SELECT
    listen_date,
    count(DISTINCT user_id) FILTER (day = listen_date) AS active_1d,
    count(DISTINCT user_id) FILTER (day > listen_date - 7) AS active_7d,
    count(DISTINCT user_id) AS active_28d
FROM (SELECT DISTINCT listen_date FROM timed_plays)
JOIN active ON day BETWEEN listen_date - 27 AND listen_date
GROUP BY listen_date
