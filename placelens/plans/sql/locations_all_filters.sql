-- Every filter at once (fewer than the cap of 1,000 rows match).
SELECT name, latitude AS lat, longitude AS lng, address, locality, region, postcode, tel, website, email,
       CASE WHEN len(fsq_category_labels) = 0 THEN '' ELSE array_to_string(fsq_category_labels, ' | ') END AS categories,
       date_closed
FROM places
WHERE name IS NOT NULL
  AND latitude IS NOT NULL AND NOT isnan(latitude)
  AND longitude IS NOT NULL AND NOT isnan(longitude)
  AND upper(country) = 'US' AND upper(region) = 'MISELVAL COUNTY'
  AND coalesce(contains(lower(array_to_string(fsq_category_labels, '|')), 'office'), false)
  AND latitude >= -1.30 AND latitude <= -1.15 AND longitude >= 0.20 AND longitude <= 0.40
  AND date_closed IS NULL
