SELECT album_id, album_title, release_date FROM first_albums
