SELECT report_id, usaf_station, wban_station, source_year, utc_time, latitude, longitude, elevation,
       temperature, temperature_dewpoint, wind_speed, ceiling_height, visibility_distance, air_pressure,
       precip_mm, sky_cover_percent, wind_direction
FROM typed_reports
