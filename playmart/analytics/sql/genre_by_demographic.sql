WITH aged AS (
    SELECT
        *,
        year(listen_date) - year(birthdate)
            - (strftime(listen_date, '%m%d') < strftime(birthdate, '%m%d'))::INT AS age
    FROM timed_plays JOIN first_users USING (user_id)
)
SELECT
    genre_name,
    gender,
    if(birthdate <= listen_date, age // 10 * 10, NULL)::INT AS age_band,
    count(*) AS listens,
    count(DISTINCT user_id) AS listeners,
    sum(listen_duration)::BIGINT AS total_duration
FROM aged JOIN track_genres USING (track_id)
GROUP BY ALL
