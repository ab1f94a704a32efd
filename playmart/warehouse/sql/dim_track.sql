SELECT track_id, song_title, popularity, duration_ms, listed.album_id
FROM catalog_rows JOIN main_albums listed USING (track_id)
QUALIFY row_number() OVER (
    PARTITION BY track_id ORDER BY loaded_at DESC, song_title, popularity, duration_ms
) = 1
