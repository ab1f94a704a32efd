WITH audiences AS (
    SELECT *, count(*) OVER (PARTITION BY artist_id) AS size
    FROM (SELECT DISTINCT artist_id, user_id FROM sessions JOIN track_artists USING (track_id))
    WHERE user_id IS NOT NULL
), pairs AS (
    SELECT
        a.artist_id,
        b.artist_id AS similar_artist_id,
        count(*) AS shared_listeners,
        count(*) / (a.size + b.size - count(*)) AS similarity
    FROM audiences a JOIN audiences b ON a.user_id = b.user_id AND a.artist_id <> b.artist_id
    GROUP BY a.artist_id, b.artist_id, a.size, b.size
    HAVING shared_listeners >= 2
)
SELECT
    artist_id,
    row_number() OVER (PARTITION BY artist_id ORDER BY similarity DESC, similar_artist_id)::INT AS position,
    * EXCLUDE (artist_id)
FROM pairs
QUALIFY position <= 10
