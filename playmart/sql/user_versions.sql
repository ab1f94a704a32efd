-- Every version of every user.
WITH exports AS (
    SELECT *, (username, gender, birthdate, location) AS state
    FROM user_feed
    WHERE user_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY user_id, loaded_at ORDER BY username, gender, birthdate, location
    ) = 1
), changes AS (
    SELECT *
    FROM exports
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY user_id ORDER BY loaded_at)
)
SELECT
    user_id, username, gender, birthdate, location AS location_id, loaded_at AS valid_from,
    coalesce(lead(loaded_at) OVER timeline, TIMESTAMP '2030-01-01') AS valid_to,
    lead(loaded_at) OVER timeline IS NULL AS is_current
FROM changes
WINDOW timeline AS (PARTITION BY user_id ORDER BY loaded_at)
