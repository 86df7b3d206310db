WITH places AS (
    SELECT DISTINCT code, latitude, longitude
    FROM airport_cells
    WHERE code IN (SELECT code FROM wanted_airport_cells)
      AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180 AND (latitude <> 0 OR longitude <> 0)
), measured AS (
    SELECT *, 2 * 6371 * asin(sqrt(least(1, sin(radians(lat - latitude) / 2) ** 2
              + cos(radians(latitude)) * cos(radians(lat)) * sin(radians(lon - longitude) / 2) ** 2))) AS distance_km
    FROM places JOIN placed_stations ON lat BETWEEN latitude - 1 AND latitude + 1
    WHERE EXISTS (SELECT 1 FROM raw_observations WHERE usaf = usaf_station AND wban = wban_station)
)
SELECT code, latitude, longitude,
       row_number() OVER (PARTITION BY code, latitude, longitude ORDER BY distance_km, station_order)::INT AS nearness,
       station_order, usaf, wban, distance_km
FROM measured
WHERE distance_km <= 50
QUALIFY nearness <= 3
