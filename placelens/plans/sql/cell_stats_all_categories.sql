-- Per-cell statistics for each of the eleven targets of the synergy map.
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
), targets AS (
    SELECT DISTINCT target FROM syn
), r AS (
    SELECT row_number() OVER () AS rid,
           CAST(floor(latitude / 0.01::DOUBLE) AS BIGINT) AS cell_x,
           CAST(floor(longitude / 0.01::DOUBLE) AS BIGINT) AS cell_y,
           locality,
           lower(array_to_string(fsq_category_labels, '|')) AS t
    FROM places
    WHERE latitude IS NOT NULL AND NOT isnan(latitude)
      AND longitude IS NOT NULL AND NOT isnan(longitude)
      AND fsq_category_labels IS NOT NULL
), m AS (
    SELECT r.rid, syn.target
    FROM r JOIN syn ON coalesce(contains(r.t, lower(syn.term)), false)
    GROUP BY r.rid, syn.target
), f AS (
    SELECT targets.target, r.cell_x, r.cell_y,
           CASE WHEN m.rid IS NOT NULL THEN 1 ELSE 0 END AS is_syn,
           CASE WHEN coalesce(contains(r.t, lower(targets.target)), false) THEN 1 ELSE 0 END AS is_target
    FROM r CROSS JOIN targets
    LEFT JOIN m ON m.rid = r.rid AND m.target = targets.target
), c AS (
    SELECT target, cell_x, cell_y, count(*) AS activity,
           CAST(sum(is_syn) AS BIGINT) AS synergy, CAST(sum(is_target) AS BIGINT) AS target_density
    FROM f GROUP BY target, cell_x, cell_y
), s AS (
    SELECT cell_x, cell_y, locality AS suburb,
           row_number() OVER (PARTITION BY cell_x, cell_y ORDER BY count(*) DESC, locality) AS rn
    FROM r WHERE locality IS NOT NULL GROUP BY cell_x, cell_y, locality
), stats AS (
    SELECT c.target, c.cell_x, c.cell_y,
           c.cell_x::DOUBLE * 0.01::DOUBLE + 0.005::DOUBLE AS center_lat,
           c.cell_y::DOUBLE * 0.01::DOUBLE + 0.005::DOUBLE AS center_lng,
           c.activity, c.synergy, c.target_density, s.suburb
    FROM c LEFT JOIN s ON c.cell_x = s.cell_x AND c.cell_y = s.cell_y AND s.rn = 1
)
SELECT * FROM stats
