WITH cells AS (
    SELECT usaf_station, wban_station, source_year,
           unnest(['temperature', 'temperature_dewpoint', 'wind_speed', 'ceiling_height',
                   'visibility_distance', 'air_pressure', 'aa1_depth', 'ga1_coverage_code',
                   'wind_direction']) AS measure,
           unnest([temperature, temperature_dewpoint, wind_speed, ceiling_height, visibility_distance,
                   air_pressure, aa1_depth, ga1_coverage_code, wind_direction]) AS cell,
           unnest([9999, 9999, 9999, 99999, 999999, 99999, 9999, 99, 999]) AS sentinel
    FROM raw_observations
), numbers AS (
    SELECT *, try_cast(regexp_extract(cell, '^ *([+-]?[0-9]{1,9}) *$', 1) AS INT) AS number FROM cells
)
SELECT usaf_station, wban_station, source_year, measure,
       count(*) FILTER (cell IS NULL) AS n_absent,
       count(*) FILTER (cell IS NOT NULL AND number IS NULL) AS n_unreadable,
       count(*) FILTER (number = sentinel) AS n_sentinel,
       count(*) FILTER (number <> sentinel) AS n_valid
FROM numbers
GROUP BY ALL
