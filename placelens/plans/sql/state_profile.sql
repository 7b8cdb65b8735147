-- Count and mean position per upper-cased state of country 'AU'; the 100 largest.
WITH g AS (
    SELECT upper(region) AS state, count(*) AS place_count, avg(latitude) AS mean_lat, avg(longitude) AS mean_lng
    FROM places
    WHERE region IS NOT NULL AND upper(country) = 'AU'
      AND latitude IS NOT NULL AND NOT isnan(latitude)
      AND longitude IS NOT NULL AND NOT isnan(longitude)
    GROUP BY upper(region)
)
SELECT state, place_count, mean_lat, mean_lng,
       CAST(row_number() OVER (ORDER BY place_count DESC, state) AS INTEGER) AS rank
FROM g
ORDER BY place_count DESC, state
LIMIT 100
