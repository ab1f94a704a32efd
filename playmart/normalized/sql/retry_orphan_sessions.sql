WITH arrivals AS (
    SELECT
        session_id,
        s.loaded_at AS held_since,
        if(s.user_id IS NULL, s.loaded_at, coalesce(u.loaded_at, 'infinity')) AS user_at,
        if(s.track_id IS NULL, s.loaded_at, coalesce(t.loaded_at, 'infinity')) AS track_at,
        if(s.location_id IS NULL, s.loaded_at, coalesce(l.loaded_at, 'infinity')) AS location_at
    FROM sessions s
    LEFT JOIN first_users u ON u.user_id = s.user_id
    LEFT JOIN first_tracks t ON t.track_id = s.track_id
    LEFT JOIN first_locations l ON l.location_id = s.location_id
)
SELECT
    session_id,
    held_since,
    CASE
        WHEN user_at > held_since THEN 'user'
        WHEN track_at > held_since THEN 'track'
        ELSE 'location'
    END AS missing,
    nullif(greatest(user_at, track_at, location_at), 'infinity') AS released_at
FROM arrivals
WHERE greatest(user_at, track_at, location_at) > held_since
