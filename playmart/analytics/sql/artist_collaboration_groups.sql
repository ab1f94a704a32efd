WITH RECURSIVE links AS (
    SELECT a.artist_id AS here, b.artist_id AS there
    FROM catalog_rows a JOIN catalog_rows b USING (track_id)
    UNION
    SELECT a.artist_id, b.artist_id FROM catalog_rows a JOIN catalog_rows b USING (album_id)
), reached(artist_id, other) AS (
    SELECT DISTINCT artist_id, artist_id FROM track_artists
    UNION
    SELECT artist_id, there FROM reached JOIN links ON here = other WHERE there IS NOT NULL
)
SELECT artist_id, min(other) AS group_id, count(*) AS group_size FROM reached GROUP BY artist_id
