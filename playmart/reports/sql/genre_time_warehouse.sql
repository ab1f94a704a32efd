SELECT genre_name, sum(listen_duration)::BIGINT AS total_duration
FROM fact_genres
GROUP BY ALL
ORDER BY total_duration DESC NULLS FIRST
