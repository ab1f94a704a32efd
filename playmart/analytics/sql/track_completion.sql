SELECT
    track_id,
    count(*) AS listens,
    count(*) FILTER (listen_duration < 30) AS skips,
    avg(least(1000::DOUBLE * listen_duration / duration_ms, 1)) AS mean_completion
FROM sessions JOIN first_tracks USING (track_id)
WHERE listen_duration >= 0 AND duration_ms > 0
GROUP BY track_id
