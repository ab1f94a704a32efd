WITH ranked AS (
    SELECT
        *,
        key_value IS NOT NULL AS keyed,
        row_number() OVER (PARTITION BY table_name, key_value, loaded_at ORDER BY variant) = 1 AS leads,
        loaded_at = first(loaded_at) OVER timeline AS earliest,
        variant = first(variant) OVER timeline AS same
    FROM delivered_rows
    WINDOW timeline AS (PARTITION BY table_name, key_value ORDER BY loaded_at, variant)
)
SELECT
    table_name,
    loaded_at,
    count(*) AS row_count,
    count(*) FILTER (NOT keyed) AS null_keys,
    count(*) FILTER (keyed AND NOT leads) AS repeats,
    count(*) FILTER (keyed AND leads AND earliest) AS new_keys,
    count(*) FILTER (keyed AND leads AND NOT earliest AND same) AS unchanged,
    count(*) FILTER (keyed AND leads AND NOT earliest AND NOT same) AS ignored_changes,
    sum(new_keys) OVER (PARTITION BY table_name ORDER BY loaded_at)::BIGINT AS stored_keys
FROM ranked
GROUP BY table_name, loaded_at
