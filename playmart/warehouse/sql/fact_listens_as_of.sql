SELECT
    session_id, user_id, valid_from, username, gender, v.location_id AS home_location_id,
    valid_from > start_session_time AS backdated
FROM timed_plays JOIN user_versions v USING (user_id)
QUALIFY row_number() OVER (
    PARTITION BY session_id ORDER BY if(backdated, NULL, valid_from) DESC NULLS LAST, valid_from
) = 1
