WITH combined AS (
    SELECT c.*, is_dst, timezone, utc_offset_h, utc_time,
           utc_time + to_seconds(utc_offset_h * 3600) AS local_date_time
    FROM clean_observations c
    JOIN (SELECT DISTINCT report_id, utc_time FROM typed_reports) USING (report_id)
    JOIN select_stations s ON s.icao IS NOT DISTINCT FROM c.icao
    JOIN zone_offsets ON tz_name = timezone
     AND is_dst = (date BETWEEN '2023-03-12' AND '2023-11-05' OR date BETWEEN '2024-03-10' AND '2024-11-03')
    QUALIFY bool_and(utc_offset_h = floor(utc_offset_h)) OVER (PARTITION BY usaf_station, wban_station, year)
)
SELECT report_id, local_date_time, local_date_time::DATE AS date, usaf_station, wban_station, year, icao,
       temperature, temperature_dewpoint, wind_speed, ceiling_height, visibility_distance, air_pressure,
       precip_mm, sky_cover_percent,
       try_cast(regexp_extract(lpad(time, 4, '0'), '^[0-9]{2}') AS INT) AS hour,
       is_dst, timezone, utc_offset_h, utc_time AS utc_date_time
FROM combined
