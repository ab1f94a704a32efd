SELECT
    user_id, username, gender, birthdate, location AS location_id,
    loaded_at AS valid_from, NULL::TIMESTAMP AS valid_to, true AS is_current
FROM user_feed
