SELECT album_id, album_title, release_date, credited.artist_id
FROM catalog_rows JOIN album_artists credited USING (album_id)
QUALIFY row_number() OVER (
    PARTITION BY album_id ORDER BY loaded_at DESC, album_title, release_date
) = 1
