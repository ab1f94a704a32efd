-- Each user as first delivered.
SELECT user_id, username, gender, birthdate, location AS location_id, loaded_at
FROM user_feed
WHERE user_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY user_id ORDER BY loaded_at, username, gender, birthdate, location
) = 1
