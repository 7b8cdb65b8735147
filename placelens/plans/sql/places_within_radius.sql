-- Located places within 5 km (great circle, Earth radius 6371.0088 km) of (-1.225, 0.295).
SELECT fsq_place_id, name, latitude, longitude, distance_km
FROM (
    SELECT
        fsq_place_id, name, latitude, longitude,
        2 * 6371.0088 * asin(sqrt(least(
            pow(sin((radians(latitude) - radians(-1.225)) / 2), 2)
            + cos(radians(-1.225)) * cos(radians(latitude))
              * pow(sin((radians(longitude) - radians(0.295)) / 2), 2),
            1.0))) AS distance_km
    FROM places
    WHERE latitude IS NOT NULL AND NOT isnan(latitude)
      AND longitude IS NOT NULL AND NOT isnan(longitude)
)
WHERE distance_km <= 5.0
