SELECT
    genre_name,
    coalesce(n.total, 0)::BIGINT AS normalized_duration,
    coalesce(w.total, 0)::BIGINT AS warehouse_duration,
    warehouse_duration - normalized_duration AS difference
FROM (SELECT genre_name, sum(listen_duration) AS total FROM session_genres GROUP BY ALL) n
FULL JOIN (SELECT genre_name, sum(listen_duration) AS total FROM fact_genres GROUP BY ALL) w
USING (genre_name)
