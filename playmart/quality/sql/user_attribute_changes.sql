WITH compared AS (
    SELECT
        new.valid_from AS loaded_at,
        unnest(['username', 'gender', 'birthdate', 'location_id']) AS attribute,
        unnest([old.username, old.gender, old.birthdate::VARCHAR, old.location_id::VARCHAR]) AS was,
        unnest([new.username, new.gender, new.birthdate::VARCHAR, new.location_id::VARCHAR]) AS became
    FROM user_versions old
    JOIN user_versions new ON new.user_id = old.user_id AND new.valid_from = old.valid_to
    WHERE NOT old.is_current
)
SELECT
    loaded_at,
    attribute,
    count(*) AS changes,
    count(*) - count(was) AS filled,
    count(*) - count(became) AS cleared
FROM compared
WHERE was IS DISTINCT FROM became
GROUP BY ALL
