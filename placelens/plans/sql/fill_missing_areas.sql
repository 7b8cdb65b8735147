-- Every place row with missing country, region and locality taken from its grid cell's most frequent value.
WITH r AS (
    SELECT *, row_number() OVER () AS rid,
           coalesce(NOT isnan(latitude) AND NOT isnan(longitude) AND latitude BETWEEN -90 AND 90
                    AND longitude BETWEEN -180 AND 180 AND NOT (latitude = 0 AND longitude = 0), false) AS usable
    FROM places
), g AS (
    SELECT rid, CAST(floor(latitude / 0.01::DOUBLE) AS BIGINT) AS cx, CAST(floor(longitude / 0.01::DOUBLE) AS BIGINT) AS cy,
           country, region, locality
    FROM r WHERE usable
), v AS (
    SELECT cx, cy, 'country' AS c, country AS val FROM g
    UNION ALL SELECT cx, cy, 'region', region FROM g
    UNION ALL SELECT cx, cy, 'locality', locality FROM g
), m AS (
    SELECT cx, cy, c, val, row_number() OVER (PARTITION BY cx, cy, c ORDER BY count(*) DESC, val) AS rn
    FROM v WHERE trim(val, ' ') <> '' GROUP BY cx, cy, c, val
), u AS (
    SELECT cx, cy, max(val) FILTER (c = 'country') AS uc, max(val) FILTER (c = 'region') AS ur,
           max(val) FILTER (c = 'locality') AS ul
    FROM m WHERE rn = 1 GROUP BY cx, cy
), j AS (
    SELECT r.*, coalesce(trim(r.country, ' '), '') = '' AND uc IS NOT NULL AS fc,
           coalesce(trim(r.region, ' '), '') = '' AND ur IS NOT NULL AS fr,
           coalesce(trim(r.locality, ' '), '') = '' AND ul IS NOT NULL AS fl, uc, ur, ul
    FROM r LEFT JOIN g ON r.rid = g.rid LEFT JOIN u ON g.cx = u.cx AND g.cy = u.cy
)
SELECT * EXCLUDE (rid, usable, fc, fr, fl, uc, ur, ul)
       REPLACE (CASE WHEN fc THEN uc ELSE country END AS country, CASE WHEN fr THEN ur ELSE region END AS region,
                CASE WHEN fl THEN ul ELSE locality END AS locality),
       list_filter([CASE WHEN fc THEN 'country' END, CASE WHEN fr THEN 'region' END, CASE WHEN fl THEN 'locality' END],
                   lambda x: x IS NOT NULL) AS filled
FROM j
