-- The whole place table, unchanged.
SELECT * FROM places
