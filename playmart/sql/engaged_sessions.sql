-- The sessions that the engagement fact covers.
SELECT
    s.*,
    strftime(start_session_time, '%Y%m%d')::INT AS date_key,
    (2024 - year(release_date))::INT AS track_age_in_2024
FROM sessions s
JOIN main_albums USING (track_id)
JOIN first_albums USING (album_id)
WHERE start_session_time IS NOT NULL AND device IS NOT NULL AND location_id IS NOT NULL
