SELECT h.icao, h.utc_hour, count(*)::INT AS n_hours, avg(p.temperature_c) AS mean_temperature_24h,
       max(p.wind_speed_ms) AS max_wind_24h,
       max(h.air_pressure_ - p.air_pressure_) FILTER (hours_back = 3) AS pressure_change_3h
FROM (SELECT *, unnest(range(24)) AS hours_back FROM airport_hours) h
JOIN airport_hours p ON p.icao = h.icao AND p.utc_hour = h.utc_hour - to_hours(hours_back)
GROUP BY ALL
