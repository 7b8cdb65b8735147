-- Each located place with its 0.01-degree cell and the cell centre.
WITH c AS (
    SELECT fsq_place_id,
           CAST(floor(latitude / 0.01::DOUBLE) AS BIGINT) AS cell_x,
           CAST(floor(longitude / 0.01::DOUBLE) AS BIGINT) AS cell_y
    FROM places
    WHERE latitude IS NOT NULL AND NOT isnan(latitude)
      AND longitude IS NOT NULL AND NOT isnan(longitude)
)
SELECT fsq_place_id, cell_x, cell_y,
       cell_x::DOUBLE * 0.01::DOUBLE + 0.005::DOUBLE AS center_lat,
       cell_y::DOUBLE * 0.01::DOUBLE + 0.005::DOUBLE AS center_lng
FROM c
