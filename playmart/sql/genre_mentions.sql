-- One row per catalog row and genre in its list.
SELECT * EXCLUDE (piece), trim(piece, ' ') AS genre_name
FROM (SELECT *, unnest(string_split(genres, ',')) AS piece FROM catalog_rows)
WHERE trim(piece, ' ') <> ''
