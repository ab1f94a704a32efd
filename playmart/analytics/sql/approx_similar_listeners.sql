WITH played AS (
    SELECT user_id, track_id, count(*) OVER (PARTITION BY user_id) AS size
    FROM sessions
    WHERE user_id IS NOT NULL AND track_id IS NOT NULL
    GROUP BY user_id, track_id
    QUALIFY size >= 10
)
SELECT
    a.user_id AS user_a,
    b.user_id AS user_b,
    count(*) AS shared_tracks,
    count(*) / (a.size + b.size - count(*)) AS similarity
FROM played a JOIN played b ON a.track_id = b.track_id AND a.user_id < b.user_id
GROUP BY a.user_id, b.user_id, a.size, b.size
HAVING similarity >= 0.5
