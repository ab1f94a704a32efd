WITH RECURSIVE edges AS (
    SELECT *, transitions / sum(transitions) OVER (PARTITION BY track_id) AS share
    FROM transition_counts
), nodes AS (
    SELECT track_id, count(*) OVER () AS size
    FROM (SELECT track_id FROM edges UNION SELECT next_track_id FROM edges)
), scores(step, track_id, score) AS (
    SELECT 0, track_id, 1 / size FROM nodes
    UNION ALL
    SELECT
        step + 1,
        track_id,
        0.15 / size + 0.85 * (
            coalesce(received, 0)
            + (SELECT coalesce(sum(score), 0) FROM scores ANTI JOIN edges USING (track_id)) / size
        )
    FROM scores
    JOIN nodes USING (track_id)
    LEFT JOIN (
        SELECT next_track_id AS track_id, sum(score * share) AS received
        FROM scores JOIN edges USING (track_id)
        GROUP BY next_track_id
    ) USING (track_id)
    WHERE step < 20
)
SELECT track_id, score FROM scores WHERE step = 20
