SELECT
    CASE regexp_replace(release_date_y, '[0-9]', '9', 'g')
        WHEN '9999' THEN if(release_date IS NULL, 'impossible', 'year')
        WHEN '9999-99-99' THEN if(release_date IS NULL, 'impossible', 'day')
        WHEN '9999-99' THEN 'month'
        ELSE if(release_date_y IS NULL, 'missing', 'unreadable')
    END AS form,
    release_date IS NOT NULL AS usable,
    count(*) AS row_count,
    count(DISTINCT album_id) AS albums
FROM catalog_rows
WHERE album_id IS NOT NULL
GROUP BY ALL
