SELECT usaf_station, wban_station, utc_time, report_type, report_id, received_at,
       temperature, temperature_dewpoint, wind_speed, ceiling_height, visibility_distance, air_pressure,
       precip_mm, sky_cover_percent, wind_direction
FROM unique_timed_reports
QUALIFY row_number() OVER (
    PARTITION BY usaf_station, wban_station, utc_time, report_type ORDER BY received_at DESC, report_id DESC
) = 1
