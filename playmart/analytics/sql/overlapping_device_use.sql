SELECT user_id, count(*) AS clashes, count(DISTINCT listen_date) AS clash_days, min(starts) AS first_clash
FROM playing_intervals this
SEMI JOIN playing_intervals other
    ON other.user_id = this.user_id
    AND other.device <> this.device
    AND other.starts <= this.starts
    AND other.ends > this.starts
GROUP BY user_id
