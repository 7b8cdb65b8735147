-- Ranked cells of every accepted 'recommend' request (target, mode, bounds, zones from the log).
WITH syn(target, term) AS (
    VALUES ('Office', 'Cafe'), ('Office', 'Dining and Drinking'), ('Office', 'Travel and Transportation'), ('Office', 'Financial'),
           ('Coworking', 'Cafe'), ('Coworking', 'Dining and Drinking'), ('Coworking', 'Technology'), ('Coworking', 'Retail'),
           ('Cafe', 'Office'), ('Cafe', 'Education'), ('Cafe', 'Retail'), ('Cafe', 'Health and Medicine'),
           ('Dining and Drinking', 'Arts and Entertainment'), ('Dining and Drinking', 'Retail'),
           ('Dining and Drinking', 'Travel and Transportation'), ('Dining and Drinking', 'Office'),
           ('Travel and Transportation', 'Retail'), ('Travel and Transportation', 'Dining and Drinking'),
           ('Travel and Transportation', 'Financial'),
           ('Education', 'Cafe'), ('Education', 'Arts and Entertainment'), ('Education', 'Retail'),
           ('Education', 'Travel and Transportation'),
           ('Financial', 'Office'), ('Financial', 'Retail'), ('Financial', 'Dining and Drinking'),
           ('Health and Medicine', 'Retail'), ('Health and Medicine', 'Office'),
           ('Health and Medicine', 'Travel and Transportation'), ('Health and Medicine', 'Pharmacy'),
           ('Retail', 'Dining and Drinking'), ('Retail', 'Arts and Entertainment'), ('Retail', 'Travel and Transportation'),
           ('Arts and Entertainment', 'Dining and Drinking'), ('Arts and Entertainment', 'Travel and Transportation'),
           ('Arts and Entertainment', 'Retail'),
           ('Technology', 'Office'), ('Technology', 'Coworking'), ('Technology', 'Education'), ('Technology', 'Cafe')
), req AS (
    SELECT request_id, trim(category) AS target,
           CASE WHEN lower(trim(mode)) IN ('opportunity', 'competitive') THEN lower(trim(mode)) ELSE 'smart' END AS mode,
           CASE WHEN regexp_full_match(trim(min_lat), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trim(min_lat) AS DOUBLE) END AS min_lat,
           CASE WHEN regexp_full_match(trim(max_lat), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trim(max_lat) AS DOUBLE) END AS max_lat,
           CASE WHEN regexp_full_match(trim(min_lng), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trim(min_lng) AS DOUBLE) END AS min_lng,
           CASE WHEN regexp_full_match(trim(max_lng), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trim(max_lng) AS DOUBLE) END AS max_lng,
           greatest(1, least(50, coalesce(CASE WHEN regexp_full_match(trim(zones), '[+-]?[0-9]+')
                                               THEN TRY_CAST(trim(zones) AS BIGINT) END, 5))) AS zones
    FROM site_requests
    WHERE endpoint = 'recommend' AND trim(category) IN (SELECT DISTINCT target FROM syn)
), r AS (
    SELECT row_number() OVER () AS rid, latitude, longitude,
           CAST(floor(latitude / 0.01::DOUBLE) AS BIGINT) AS cell_x,
           CAST(floor(longitude / 0.01::DOUBLE) AS BIGINT) AS cell_y,
           locality,
           lower(array_to_string(fsq_category_labels, '|')) AS t
    FROM places
    WHERE latitude IS NOT NULL AND NOT isnan(latitude)
      AND longitude IS NOT NULL AND NOT isnan(longitude)
      AND fsq_category_labels IS NOT NULL
), m AS (
    SELECT r.rid, syn.target FROM r JOIN syn ON coalesce(contains(r.t, lower(syn.term)), false)
    GROUP BY r.rid, syn.target
), pr AS (
    SELECT req.request_id, req.mode, req.zones, r.cell_x, r.cell_y, r.locality,
           CASE WHEN m.rid IS NOT NULL THEN 1 ELSE 0 END AS is_syn,
           CASE WHEN coalesce(contains(r.t, lower(req.target)), false) THEN 1 ELSE 0 END AS is_target
    FROM req JOIN r
      ON (req.min_lat IS NULL OR r.latitude >= req.min_lat) AND (req.max_lat IS NULL OR r.latitude <= req.max_lat)
     AND (req.min_lng IS NULL OR r.longitude >= req.min_lng) AND (req.max_lng IS NULL OR r.longitude <= req.max_lng)
    LEFT JOIN m ON m.rid = r.rid AND m.target = req.target
), c AS (
    SELECT request_id, mode, zones, cell_x, cell_y, count(*) AS activity,
           CAST(sum(is_syn) AS BIGINT) AS synergy, CAST(sum(is_target) AS BIGINT) AS target_density
    FROM pr GROUP BY request_id, mode, zones, cell_x, cell_y
), s AS (
    SELECT request_id, cell_x, cell_y, locality AS suburb,
           row_number() OVER (PARTITION BY request_id, cell_x, cell_y ORDER BY count(*) DESC, locality) AS rn
    FROM pr WHERE locality IS NOT NULL GROUP BY request_id, cell_x, cell_y, locality
), scored AS (
    SELECT c.*, s.suburb,
           CASE c.mode
               WHEN 'opportunity' THEN 100.0::DOUBLE * synergy::DOUBLE / activity::DOUBLE - 20.0::DOUBLE * target_density::DOUBLE
               WHEN 'competitive' THEN activity::DOUBLE + 1.5::DOUBLE * synergy::DOUBLE - target_density::DOUBLE
               ELSE 0.5::DOUBLE * activity::DOUBLE + 1.2::DOUBLE * synergy::DOUBLE - 4.0::DOUBLE * target_density::DOUBLE
           END AS score
    FROM c LEFT JOIN s ON c.request_id = s.request_id AND c.cell_x = s.cell_x AND c.cell_y = s.cell_y AND s.rn = 1
    WHERE activity > 5
), ranked AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY request_id ORDER BY score DESC, cell_x, cell_y) AS INTEGER) AS rank
    FROM scored
)
SELECT request_id, rank,
       cell_x::DOUBLE * 0.01::DOUBLE + 0.005::DOUBLE AS center_lat,
       cell_y::DOUBLE * 0.01::DOUBLE + 0.005::DOUBLE AS center_lng,
       activity, synergy, target_density, score, suburb
FROM ranked WHERE rank <= zones
