SELECT report_id, usaf_station, wban_station, source_year AS year, icao, utc_date AS date, obs_time AS time,
       temperature, temperature_dewpoint, wind_speed, ceiling_height / 10 AS ceiling_height,
       visibility_distance / 10 AS visibility_distance, air_pressure, precip_mm, sky_cover_percent
FROM typed_reports
JOIN (SELECT DISTINCT usaf, wban, icao FROM select_stations) ON usaf = usaf_station AND wban = wban_station
WHERE source_year IN (2023, 2024)
