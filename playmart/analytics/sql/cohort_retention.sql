WITH members AS (
    SELECT
        user_id,
        date_trunc('week', min(listen_date))::DATE AS cohort_week,
        count(*) OVER (PARTITION BY cohort_week) AS cohort_size
    FROM timed_plays
    GROUP BY user_id
)
SELECT
    cohort_week,
    ((listen_date - cohort_week) // 7)::INT AS weeks_since,
    cohort_size,
    count(DISTINCT user_id) AS listeners,
    listeners / cohort_size AS retention
FROM timed_plays JOIN members USING (user_id)
GROUP BY cohort_week, weeks_since, cohort_size
