-- All columns but the surrogate key, whose values are free.
SELECT * FROM user_versions
