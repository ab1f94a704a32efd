SELECT location_id, country
FROM location_feed
WHERE location_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY location_id ORDER BY loaded_at DESC, country) = 1
