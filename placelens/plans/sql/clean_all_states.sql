-- Contact fields of 'AU' rows with both coordinates present.
SELECT name, latitude, longitude, address, locality, region, date_closed, tel, website, email, fsq_category_labels
FROM places
WHERE country = 'AU'
  AND latitude IS NOT NULL AND NOT isnan(latitude) AND longitude IS NOT NULL AND NOT isnan(longitude)
