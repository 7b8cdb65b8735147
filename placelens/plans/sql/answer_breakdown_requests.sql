-- Top-twelve category breakdown of every 'category-breakdown' request.
WITH req AS (
    SELECT request_id,
           nullif(upper(trim(country)), '') AS c,
           nullif(upper(trim(state)), '') AS s,
           CASE WHEN regexp_full_match(trim(min_lat), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trim(min_lat) AS DOUBLE) END AS min_lat,
           CASE WHEN regexp_full_match(trim(max_lat), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trim(max_lat) AS DOUBLE) END AS max_lat,
           CASE WHEN regexp_full_match(trim(min_lng), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trim(min_lng) AS DOUBLE) END AS min_lng,
           CASE WHEN regexp_full_match(trim(max_lng), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trim(max_lng) AS DOUBLE) END AS max_lng,
           1 AS one
    FROM site_requests
    WHERE endpoint = 'category-breakdown'
), rows AS (
    SELECT req.request_id, unnest(p.fsq_category_labels) AS label
    FROM req JOIN places p
      ON p.latitude IS NOT NULL AND NOT isnan(p.latitude)
     AND p.longitude IS NOT NULL AND NOT isnan(p.longitude)
     AND p.fsq_category_labels IS NOT NULL
     AND (req.c IS NULL OR upper(p.country) = req.c)
     AND (req.s IS NULL OR upper(p.region) = req.s)
     AND (req.min_lat IS NULL OR p.latitude >= req.min_lat) AND (req.max_lat IS NULL OR p.latitude <= req.max_lat)
     AND (req.min_lng IS NULL OR p.longitude >= req.min_lng) AND (req.max_lng IS NULL OR p.longitude <= req.max_lng)
), g AS (
    SELECT request_id, split_part(label, ' > ', 1) AS category, count(*) AS label_count
    FROM rows WHERE label IS NOT NULL GROUP BY 1, 2
), ranked AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY request_id ORDER BY label_count DESC, category) AS INTEGER) AS rank
    FROM g
)
SELECT request_id, rank, category, label_count FROM ranked WHERE rank <= 12
