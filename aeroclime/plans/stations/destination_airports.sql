SELECT w.code, a.icao, w.city_name, w.country, a.name
FROM wanted_airport_cells w
JOIN airport_cells a ON w.code IS NOT DISTINCT FROM a.code
