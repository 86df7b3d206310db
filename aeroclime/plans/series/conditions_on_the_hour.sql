SELECT usaf_station, wban_station, utc_hour, report_id, date_diff('minute', utc_time, utc_hour)::INT AS age_minutes,
       temperature, temperature_dewpoint, wind_speed, ceiling_height, visibility_distance, air_pressure,
       precip_mm, sky_cover_percent
FROM (SELECT *, date_trunc('hour', utc_time) + to_hours(unnest([0, 1, 2])) AS utc_hour FROM unique_timed_reports)
WHERE temperature IS NOT NULL AND utc_time BETWEEN utc_hour - INTERVAL 90 MINUTE AND utc_hour
QUALIFY row_number() OVER (
    PARTITION BY usaf_station, wban_station, utc_hour ORDER BY utc_time DESC, received_at DESC, report_id DESC
) = 1
