-- Six model features of every cafe training cell (cells with more than two places).
WITH r AS (
    SELECT CAST(floor(latitude / 0.01::DOUBLE) AS BIGINT) AS cell_x,
           CAST(floor(longitude / 0.01::DOUBLE) AS BIGINT) AS cell_y,
           lower(array_to_string(fsq_category_labels, '|')) AS t
    FROM places
    WHERE latitude IS NOT NULL AND NOT isnan(latitude)
      AND longitude IS NOT NULL AND NOT isnan(longitude)
      AND fsq_category_labels IS NOT NULL
), c AS (
    SELECT cell_x, cell_y, count(*) AS activity,
           CAST(sum(CASE WHEN coalesce(contains(t, 'office') OR contains(t, 'education')
                         OR contains(t, 'retail') OR contains(t, 'health and medicine'), false)
                    THEN 1 ELSE 0 END) AS BIGINT) AS synergy,
           CAST(sum(CASE WHEN coalesce(contains(t, 'cafe'), false) THEN 1 ELSE 0 END) AS BIGINT) AS target_density
    FROM r GROUP BY cell_x, cell_y
    HAVING count(*) > 2
), f AS (
    SELECT cell_x, cell_y, activity, synergy, target_density,
           synergy::DOUBLE / greatest(activity::DOUBLE, 1.0::DOUBLE) AS synergy_ratio,
           target_density::DOUBLE / greatest(activity::DOUBLE, 1.0::DOUBLE) AS competition_ratio,
           ln(1.0::DOUBLE + activity::DOUBLE) AS log_activity
    FROM c
)
SELECT * FROM f
