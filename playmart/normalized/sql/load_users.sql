SELECT user_id, username, gender, birthdate, location_id FROM first_users
