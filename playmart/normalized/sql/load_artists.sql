SELECT artist_id, artist_name
FROM catalog_rows
WHERE artist_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY artist_id ORDER BY loaded_at, artist_name) = 1
