WITH sent AS (
    SELECT *, (user_id, start_session_time, device, track_id, listen_duration, location_id) AS state
    FROM session_feed
    WHERE session_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY session_id, loaded_at
        ORDER BY user_id, start_session_time, device, track_id, listen_duration, location_id
    ) = 1
), changes AS (
    SELECT *
    FROM sent
    QUALIFY state IS DISTINCT FROM lag(state, 1, state) OVER (PARTITION BY session_id ORDER BY loaded_at)
)
SELECT
    * EXCLUDE (state, loaded_at),
    count(*) OVER (PARTITION BY session_id) AS updates,
    loaded_at AS updated_at
FROM changes
QUALIFY loaded_at = max(loaded_at) OVER (PARTITION BY session_id)
