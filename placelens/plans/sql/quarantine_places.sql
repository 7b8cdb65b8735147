-- Rows that cannot be placed on a map, with the reason.
SELECT * FROM (
    SELECT *,
           CASE WHEN latitude IS NULL OR isnan(latitude) OR longitude IS NULL OR isnan(longitude)
                    THEN 'missing_coordinates'
                WHEN latitude < -90 OR latitude > 90 OR longitude < -180 OR longitude > 180
                    THEN 'out_of_range'
           END AS reason
    FROM places
) WHERE reason IS NOT NULL
