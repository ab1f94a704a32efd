SELECT row_number() OVER (ORDER BY min(loaded_at), device)::INT AS device_id, device AS device_type
FROM sessions
GROUP BY device
