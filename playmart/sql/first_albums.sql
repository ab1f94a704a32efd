-- Each album as first delivered.
SELECT album_id, album_title, release_date
FROM catalog_rows
WHERE album_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY album_id ORDER BY loaded_at, album_title, release_date) = 1
