WITH timed AS (
    SELECT *, date + time_utc::TIME AS utc_date_time,
           timezone(known.name, timezone('UTC', utc_date_time)) AS local_date_time
    FROM hourly_weather_corrected
    JOIN (SELECT DISTINCT icao, timezone FROM corrected_reports) USING (icao)
    LEFT JOIN pg_timezone_names() known ON known.name = timezone
)
SELECT local_date_time, icao,
       temperature_c, dewpoint_c, wind_speed_ms, ceiling_height_m, visibility_m, air_pressure_, precip_mm,
       sky_cover_percent,
       timezone, epoch(local_date_time - utc_date_time) / 3600 AS utc_offset_h, utc_date_time
FROM timed
