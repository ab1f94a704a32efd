WITH placed AS (
    SELECT user_id, v.location_id AS home_location_id, p.location_id
    FROM timed_plays p JOIN user_versions v USING (user_id)
    WHERE p.location_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY session_id
        ORDER BY if(valid_from <= start_session_time, valid_from, NULL) DESC NULLS LAST, valid_from
    ) = 1
)
SELECT
    home_location_id,
    location_id,
    count(*) AS listens,
    count(DISTINCT user_id) AS listeners,
    count(*) / sum(count(*)) OVER (PARTITION BY home_location_id) AS share
FROM placed
GROUP BY home_location_id, location_id
