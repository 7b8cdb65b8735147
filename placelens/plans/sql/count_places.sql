-- Number of rows of the place table.
SELECT count(*) AS num_rows FROM places
