-- The place table with upper-cased keys, grid cell ids and joined label text.
SELECT *,
       upper(country) AS country_uc,
       upper(region) AS region_uc,
       CASE WHEN latitude IS NOT NULL AND NOT isnan(latitude)
            THEN CAST(floor(latitude / 0.01::DOUBLE) AS BIGINT) END AS cell_x,
       CASE WHEN longitude IS NOT NULL AND NOT isnan(longitude)
            THEN CAST(floor(longitude / 0.01::DOUBLE) AS BIGINT) END AS cell_y,
       CASE WHEN len(fsq_category_labels) = 0 THEN ''
            ELSE array_to_string(fsq_category_labels, '|') END AS label_text
FROM places
