SELECT code, latitude, longitude, utc_hour, count(*)::INT AS n_stations,
       sum(temperature / greatest(distance_km, 1) ** 2) / sum(1 / greatest(distance_km, 1) ** 2) AS temperature
FROM nearby_hours
GROUP BY ALL
