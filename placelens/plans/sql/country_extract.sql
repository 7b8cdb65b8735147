-- Every column of the rows whose country is exactly 'AU'.
SELECT * FROM places WHERE country = 'AU'
