-- Count and mean position per exact country value; the 250 largest, ties by country.
WITH g AS (
    SELECT country, count(*) AS place_count, avg(latitude) AS mean_lat, avg(longitude) AS mean_lng
    FROM places
    WHERE country IS NOT NULL
      AND latitude IS NOT NULL AND NOT isnan(latitude)
      AND longitude IS NOT NULL AND NOT isnan(longitude)
    GROUP BY country
)
SELECT country, place_count, mean_lat, mean_lng,
       CAST(row_number() OVER (ORDER BY place_count DESC, country) AS INTEGER) AS rank
FROM g
ORDER BY place_count DESC, country
LIMIT 250
