-- Top ten office sites by the competitive score inside latitude -1.30..-1.15, longitude 0.20..0.40.
WITH r AS (
    SELECT CAST(floor(latitude / 0.01::DOUBLE) AS BIGINT) AS cell_x,
           CAST(floor(longitude / 0.01::DOUBLE) AS BIGINT) AS cell_y,
           locality,
           lower(array_to_string(fsq_category_labels, '|')) AS t
    FROM places
    WHERE latitude IS NOT NULL AND NOT isnan(latitude)
      AND longitude IS NOT NULL AND NOT isnan(longitude)
      AND fsq_category_labels IS NOT NULL
      AND latitude >= -1.30 AND latitude <= -1.15 AND longitude >= 0.20 AND longitude <= 0.40
), c AS (
    SELECT cell_x, cell_y, count(*) AS activity,
           CAST(sum(CASE WHEN coalesce(contains(t, 'cafe') OR contains(t, 'dining and drinking')
                         OR contains(t, 'travel and transportation') OR contains(t, 'financial'), false)
                    THEN 1 ELSE 0 END) AS BIGINT) AS synergy,
           CAST(sum(CASE WHEN coalesce(contains(t, 'office'), false) THEN 1 ELSE 0 END) AS BIGINT) AS target_density
    FROM r GROUP BY cell_x, cell_y
), s AS (
    SELECT cell_x, cell_y, locality AS suburb,
           row_number() OVER (PARTITION BY cell_x, cell_y ORDER BY count(*) DESC, locality) AS rn
    FROM r WHERE locality IS NOT NULL GROUP BY cell_x, cell_y, locality
), scored AS (
    SELECT c.*, s.suburb,
           activity::DOUBLE + 1.5::DOUBLE * synergy::DOUBLE - target_density::DOUBLE AS score
    FROM c LEFT JOIN s ON c.cell_x = s.cell_x AND c.cell_y = s.cell_y AND s.rn = 1
    WHERE activity > 5
)
SELECT CAST(row_number() OVER (ORDER BY score DESC, cell_x, cell_y) AS INTEGER) AS rank,
       cell_x::DOUBLE * 0.01::DOUBLE + 0.005::DOUBLE AS center_lat,
       cell_y::DOUBLE * 0.01::DOUBLE + 0.005::DOUBLE AS center_lng,
       activity, synergy, target_density, score, suburb
FROM scored
ORDER BY score DESC, cell_x, cell_y
LIMIT 10
