-- Each track as first delivered.
SELECT track_id, song_title, popularity, duration_ms, loaded_at
FROM catalog_rows
QUALIFY row_number() OVER (
    PARTITION BY track_id ORDER BY loaded_at, song_title, popularity, duration_ms
) = 1
