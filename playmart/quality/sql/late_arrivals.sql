WITH dated AS (
    SELECT
        date_trunc('month', listen_date)::DATE AS month,
        loaded_at,
        cume_dist() OVER (PARTITION BY month ORDER BY loaded_at) AS completeness
    FROM sessions
    WHERE listen_date IS NOT NULL
)
SELECT month, loaded_at, count(*) AS sessions, completeness FROM dated GROUP BY ALL
