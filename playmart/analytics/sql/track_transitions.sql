SELECT
    track_id,
    row_number() OVER (PARTITION BY track_id ORDER BY transitions DESC, next_track_id)::INT AS position,
    next_track_id,
    transitions,
    transitions / sum(transitions) OVER (PARTITION BY track_id) AS share
FROM transition_counts
QUALIFY position <= 5
