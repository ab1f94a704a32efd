SELECT location_id, country FROM first_locations
