WITH portions AS (
    SELECT genre_name, listen_duration / count(*) OVER (PARTITION BY session_id) AS portion
    FROM sessions LEFT JOIN track_genres USING (track_id)
    WHERE listen_duration > 0
)
SELECT genre_name, sum(portion) AS allocated_duration, sum(portion) / sum(sum(portion)) OVER () AS share
FROM portions
GROUP BY genre_name
