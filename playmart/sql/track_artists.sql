SELECT DISTINCT track_id, artist_id FROM catalog_rows WHERE artist_id IS NOT NULL
