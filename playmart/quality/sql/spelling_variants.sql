WITH names(kind, name) AS (
    SELECT 'device', device FROM sessions
    UNION ALL SELECT 'genre', genre_name FROM artist_genres
    UNION ALL SELECT 'country', country FROM first_locations
)
SELECT kind, name, count(*) AS uses, first(name) OVER (alike ORDER BY count(*) DESC, name) AS usual_name
FROM names
WHERE name IS NOT NULL
GROUP BY kind, name
WINDOW alike AS (PARTITION BY kind, lower(trim(name, ' ' || chr(9) || chr(10) || chr(13) || chr(160))))
QUALIFY count(*) OVER alike > 1
