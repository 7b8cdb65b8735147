-- Per populated cell, activity and the cafe statistics summed over its 3 x 3 block of cells.
WITH grid AS (
    SELECT
        CAST(floor(latitude / 0.01::DOUBLE) AS BIGINT) AS cell_x,
        CAST(floor(longitude / 0.01::DOUBLE) AS BIGINT) AS cell_y,
        lower(array_to_string(fsq_category_labels, '|')) AS text
    FROM places
    WHERE latitude IS NOT NULL AND NOT isnan(latitude)
      AND longitude IS NOT NULL AND NOT isnan(longitude)
      AND fsq_category_labels IS NOT NULL
), cells AS (
    SELECT
        cell_x,
        cell_y,
        count(*) AS activity,
        sum(CASE WHEN coalesce(contains(text, 'office'), false)
                   OR coalesce(contains(text, 'education'), false)
                   OR coalesce(contains(text, 'retail'), false)
                   OR coalesce(contains(text, 'health and medicine'), false)
                 THEN 1 ELSE 0 END) AS synergy,
        sum(CASE WHEN coalesce(contains(text, 'cafe'), false) THEN 1 ELSE 0 END) AS target_density
    FROM grid
    GROUP BY 1, 2
)
SELECT
    c.cell_x,
    c.cell_y,
    c.cell_x::DOUBLE * 0.01::DOUBLE + 0.005::DOUBLE AS center_lat,
    c.cell_y::DOUBLE * 0.01::DOUBLE + 0.005::DOUBLE AS center_lng,
    CAST(c.activity AS BIGINT) AS activity,
    CAST(count(*) AS INTEGER) AS block_cells,
    CAST(sum(n.activity) AS BIGINT) AS block_activity,
    CAST(sum(n.synergy) AS BIGINT) AS block_synergy,
    CAST(sum(n.target_density) AS BIGINT) AS block_target_density
FROM cells c
JOIN cells n
  ON n.cell_x BETWEEN c.cell_x - 1 AND c.cell_x + 1
 AND n.cell_y BETWEEN c.cell_y - 1 AND c.cell_y + 1
GROUP BY c.cell_x, c.cell_y, c.activity
