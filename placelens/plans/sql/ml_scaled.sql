-- The six features of every cafe training cell standardised by population mean and deviation.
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
, m AS (
    SELECT avg(activity::DOUBLE) AS m1, stddev_pop(activity::DOUBLE) AS s1,
           avg(synergy::DOUBLE) AS m2, stddev_pop(synergy::DOUBLE) AS s2,
           avg(target_density::DOUBLE) AS m3, stddev_pop(target_density::DOUBLE) AS s3,
           avg(synergy_ratio) AS m4, stddev_pop(synergy_ratio) AS s4,
           avg(competition_ratio) AS m5, stddev_pop(competition_ratio) AS s5,
           avg(log_activity) AS m6, stddev_pop(log_activity) AS s6
    FROM f
)
SELECT cell_x, cell_y,
       (activity::DOUBLE - m1) / (CASE WHEN s1 = 0 THEN 1 ELSE s1 END) AS z_activity,
       (synergy::DOUBLE - m2) / (CASE WHEN s2 = 0 THEN 1 ELSE s2 END) AS z_synergy,
       (target_density::DOUBLE - m3) / (CASE WHEN s3 = 0 THEN 1 ELSE s3 END) AS z_target_density,
       (synergy_ratio - m4) / (CASE WHEN s4 = 0 THEN 1 ELSE s4 END) AS z_synergy_ratio,
       (competition_ratio - m5) / (CASE WHEN s5 = 0 THEN 1 ELSE s5 END) AS z_competition_ratio,
       (log_activity - m6) / (CASE WHEN s6 = 0 THEN 1 ELSE s6 END) AS z_log_activity
FROM f, m
