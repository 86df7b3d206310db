WITH earlier AS (
    SELECT utc_time::DATE AS date, icao, strftime(utc_time, '%H:00') AS time_utc,
           round_even(sum(round(temperature * 100)) / count(temperature), 0) / 100 AS temperature_c,
           round_even(sum(round(temperature_dewpoint * 100)) / count(temperature_dewpoint), 0) / 100 AS dewpoint_c,
           round_even(sum(round(wind_speed * 100)) / count(wind_speed), 0) / 100 AS wind_speed_ms,
           round_even(sum(round(ceiling_height * 100)) / count(ceiling_height), 0) / 100 AS ceiling_height_m,
           round_even(sum(round(visibility_distance * 100)) / count(visibility_distance), 0) / 100 AS visibility_m,
           round_even(sum(round(air_pressure * 100)) / count(air_pressure), 0) / 100 AS air_pressure_,
           round_even(sum(round(precip_mm * 100)) / count(precip_mm), 0) / 100 AS precip_mm,
           round_even(sum(round(sky_cover_percent * 100)) / count(sky_cover_percent), 0) / 100 AS sky_cover_percent
    FROM (
        SELECT DISTINCT icao, utc_time,
               temperature, temperature_dewpoint, wind_speed, ceiling_height, visibility_distance, air_pressure,
               precip_mm, sky_cover_percent
        FROM corrected_reports
        WHERE received_at < TIMESTAMP '2024-01-01'
    )
    GROUP BY ALL
)
SELECT rebuilt.*,
       CASE WHEN earlier.icao IS NULL THEN 'inserted'
            WHEN earlier IS DISTINCT FROM rebuilt THEN 'updated'
            ELSE 'unchanged' END AS change
FROM hourly_weather_corrected rebuilt
LEFT JOIN earlier ON earlier.date = rebuilt.date AND earlier.icao = rebuilt.icao AND earlier.time_utc = rebuilt.time_utc
