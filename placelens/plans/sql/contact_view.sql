-- Contact fields of every row whose country is exactly 'AU'.
SELECT name, latitude, longitude, address, locality, region, date_closed, tel, website, email, fsq_category_labels
FROM places
WHERE country = 'AU'
