WITH timed AS (
    SELECT *, (date BETWEEN '2023-03-12' AND '2023-11-05' OR date BETWEEN '2024-03-10' AND '2024-11-03') AS is_dst,
           CASE WHEN time_utc < '24' THEN date + try_cast(time_utc AS TIME) END AS utc_date_time
    FROM hourly_weather
)
SELECT utc_date_time + to_seconds(utc_offset_h * 3600) AS local_date_time, h.icao,
       temperature_c, dewpoint_c, wind_speed_ms, ceiling_height_m, visibility_m, air_pressure_, precip_mm,
       sky_cover_percent, h.is_dst, timezone, utc_offset_h, utc_date_time
FROM timed h
JOIN select_stations s ON s.icao IS NOT DISTINCT FROM h.icao
LEFT JOIN zone_offsets z ON tz_name = timezone AND z.is_dst = h.is_dst
