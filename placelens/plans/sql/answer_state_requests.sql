-- State profile of the country of every 'states' request.
WITH req AS (
    SELECT request_id, upper(trim(country)) AS c
    FROM site_requests
    WHERE endpoint = 'states' AND country IS NOT NULL AND trim(country) <> ''
), g AS (
    SELECT req.request_id, upper(p.region) AS state, count(*) AS place_count,
           avg(p.latitude) AS mean_lat, avg(p.longitude) AS mean_lng
    FROM req JOIN places p
      ON upper(p.country) = req.c AND p.region IS NOT NULL
     AND p.latitude IS NOT NULL AND NOT isnan(p.latitude)
     AND p.longitude IS NOT NULL AND NOT isnan(p.longitude)
    GROUP BY req.request_id, upper(p.region)
), ranked AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY request_id ORDER BY place_count DESC, state) AS INTEGER) AS rank
    FROM g
)
SELECT request_id, rank, state, place_count, mean_lat, mean_lng FROM ranked WHERE rank <= 100
