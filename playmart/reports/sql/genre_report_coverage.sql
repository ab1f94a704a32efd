SELECT
    CASE
        WHEN track_id IS NULL THEN 'no_track'
        WHEN track_id NOT IN (SELECT track_id FROM catalog_rows) THEN 'unknown_track'
        WHEN album_id IS NULL THEN 'no_album'
        WHEN artist_id IS NULL THEN 'no_artist'
        WHEN artist_id NOT IN (SELECT artist_id FROM artist_genres) THEN 'no_genre'
        ELSE 'reported'
    END AS outcome,
    count(DISTINCT track_id) AS tracks,
    count(*) AS listens,
    sum(listen_duration)::BIGINT AS total_duration
FROM listen_facts
LEFT JOIN main_albums USING (track_id)
LEFT JOIN album_artists USING (album_id)
GROUP BY outcome
