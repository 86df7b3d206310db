SELECT DISTINCT c.icao, year, date, time,
       temperature, temperature_dewpoint, wind_speed, ceiling_height, visibility_distance, air_pressure,
       precip_mm, sky_cover_percent
FROM clean_observations c
JOIN select_stations s ON usaf = usaf_station AND wban = wban_station AND s.icao IS NOT DISTINCT FROM c.icao
QUALIFY station_order = max(station_order) OVER (PARTITION BY c.icao, year)
