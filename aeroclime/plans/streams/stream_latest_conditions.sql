SELECT usaf_station, wban_station, utc_time, received_at, report_id,
       temperature, temperature_dewpoint, wind_speed, ceiling_height, visibility_distance, air_pressure,
       precip_mm, sky_cover_percent, wind_direction
FROM unique_timed_reports
WHERE temperature IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY usaf_station, wban_station ORDER BY utc_time DESC, received_at DESC, report_id DESC
) = 1
