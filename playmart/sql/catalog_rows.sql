-- The catalog rows that name a track, with the album's parsed release date.
SELECT
    *,
    CASE
        WHEN release_date_y LIKE '0000%' THEN NULL
        WHEN regexp_full_match(release_date_y, '[0-9]{4}')
            THEN try_cast(release_date_y || '-01-01' AS DATE)
        WHEN regexp_full_match(release_date_y, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            THEN try_cast(release_date_y AS DATE)
    END AS release_date
FROM catalog_feed
WHERE track_id IS NOT NULL
