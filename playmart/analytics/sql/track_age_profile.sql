SELECT
    date_trunc('month', listen_date)::DATE AS month,
    track_age_in_2024,
    count(DISTINCT track_id) AS tracks,
    count(*) AS listens,
    count(*) / sum(count(*)) OVER (PARTITION BY month) AS share
FROM engaged_sessions
GROUP BY month, track_age_in_2024
