SELECT track_id, count(*) AS approx_listens
FROM sessions
WHERE track_id IS NOT NULL
GROUP BY track_id
QUALIFY 1000 * count(*) >= sum(count(*)) OVER ()
