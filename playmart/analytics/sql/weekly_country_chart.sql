WITH ranked AS (
    SELECT
        country,
        date_trunc('week', listen_date)::DATE AS week_start,
        row_number() OVER (PARTITION BY country, week_start ORDER BY count(*) DESC, track_id)::INT AS position,
        track_id,
        count(*) AS listens
    FROM sessions JOIN first_locations USING (location_id)
    WHERE listen_date IS NOT NULL AND track_id IS NOT NULL AND country IS NOT NULL
    GROUP BY country, week_start, track_id
)
SELECT this.*, earlier.position AS previous_position
FROM ranked this
LEFT JOIN ranked earlier
    ON earlier.country = this.country
    AND earlier.track_id = this.track_id
    AND earlier.week_start = this.week_start - 7
WHERE this.position <= 10
