-- All columns but the key itself, which may go to any session of its load.
SELECT session_id, loaded_at AS assigned_at FROM sessions
