-- The whole place table, unchanged, as read back from the per-country folders.
SELECT * FROM places
