WITH steps(instant, step) AS (
    SELECT starts, 1 FROM playing_intervals
    UNION ALL
    SELECT ends, -1 FROM playing_intervals
    UNION ALL
    SELECT unnest(generate_series(min(listen_date)::TIMESTAMP, max(ends), INTERVAL 1 DAY)), 0
    FROM playing_intervals
), levels AS (
    SELECT instant, sum(sum(step)) OVER (ORDER BY instant)::BIGINT AS playing FROM steps GROUP BY instant
)
SELECT instant::DATE AS listen_date, playing AS peak_sessions, instant AS peak_at
FROM levels
WHERE playing > 0
QUALIFY row_number() OVER (PARTITION BY listen_date ORDER BY playing DESC, instant) = 1
