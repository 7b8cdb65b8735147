-- State profile of every upper-cased country; the 100 largest states of each.
WITH g AS (
    SELECT upper(country) AS country_uc, upper(region) AS state, count(*) AS place_count,
           avg(latitude) AS mean_lat, avg(longitude) AS mean_lng
    FROM places
    WHERE country IS NOT NULL AND region IS NOT NULL
      AND latitude IS NOT NULL AND NOT isnan(latitude)
      AND longitude IS NOT NULL AND NOT isnan(longitude)
    GROUP BY upper(country), upper(region)
), r AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY country_uc ORDER BY place_count DESC, state) AS INTEGER) AS rank
    FROM g
)
SELECT country_uc, state, place_count, mean_lat, mean_lng, rank FROM r WHERE rank <= 100
