SELECT DISTINCT track_id, album_id FROM catalog_rows WHERE album_id IS NOT NULL
