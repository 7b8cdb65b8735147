-- One row per place id: the row with the latest refresh date (copies are identical).
SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY fsq_place_id ORDER BY CAST(date_refreshed AS DATE) DESC) AS rn
    FROM places
) WHERE rn = 1
