WITH claims(kind, entity_id, value) AS (
    SELECT 'artist_name', artist_id, artist_name FROM catalog_rows
    UNION SELECT 'album_title', album_id, album_title FROM catalog_rows
    UNION SELECT 'album_release', album_id, release_date_y FROM catalog_rows
    UNION SELECT 'album_artist', album_id, artist_id FROM catalog_rows
    UNION SELECT 'track_album', track_id, album_id FROM catalog_rows
)
SELECT kind, entity_id, count(value) AS variants, min(value) AS smallest, max(value) AS largest
FROM claims
WHERE entity_id IS NOT NULL
GROUP BY ALL
HAVING variants > 1
