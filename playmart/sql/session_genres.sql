-- Each session once per artist of its track and genre of that artist.
SELECT genre_name, listen_date, listen_duration
FROM sessions
JOIN track_artists USING (track_id)
JOIN artist_genres USING (artist_id)
