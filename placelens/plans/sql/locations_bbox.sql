-- Places inside latitude -1.26..-1.20 and longitude 0.27..0.33, inclusive.
SELECT name, latitude AS lat, longitude AS lng, address, locality, region, postcode, tel, website, email,
       CASE WHEN len(fsq_category_labels) = 0 THEN '' ELSE array_to_string(fsq_category_labels, ' | ') END AS categories,
       date_closed
FROM places
WHERE name IS NOT NULL
  AND latitude IS NOT NULL AND NOT isnan(latitude)
  AND longitude IS NOT NULL AND NOT isnan(longitude)
  AND latitude >= -1.26 AND latitude <= -1.20 AND longitude >= 0.27 AND longitude <= 0.33
