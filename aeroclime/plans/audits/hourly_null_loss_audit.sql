WITH cells AS (
    SELECT icao, year, date, time_utc,
           unnest(['temperature_c', 'dewpoint_c', 'wind_speed_ms', 'ceiling_height_m', 'visibility_m',
                   'air_pressure_', 'precip_mm', 'sky_cover_percent']) AS measure,
           unnest([temperature, temperature_dewpoint, wind_speed, ceiling_height, visibility_distance,
                   air_pressure, precip_mm, sky_cover_percent]) AS reading
    FROM observations_by_hour
), hours AS (
    SELECT icao, year, measure, bool_or(reading IS NULL) AS is_void, bool_or(reading IS NOT NULL) AS has_value
    FROM cells
    GROUP BY icao, year, date, time_utc, measure
)
SELECT icao, year, measure, count(*) AS n_hours, count(*) FILTER (is_void) AS n_null,
       count(*) FILTER (is_void AND has_value) AS n_recoverable
FROM hours
GROUP BY ALL
