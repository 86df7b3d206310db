SELECT report_id, icao, timezone, utc_time AS utc_date_time, local_date_time, date,
       temperature, temperature_dewpoint, wind_speed, ceiling_height, visibility_distance, air_pressure,
       precip_mm, sky_cover_percent
FROM corrected_reports
