WITH numbers AS (
    SELECT * REPLACE (
           try_cast(regexp_extract(latitude, '^ *([+-]?[0-9]{1,9}) *$', 1) AS INT) AS latitude,
           try_cast(regexp_extract(longitude, '^ *([+-]?[0-9]{1,9}) *$', 1) AS INT) AS longitude,
           try_cast(regexp_extract(elevation, '^ *([+-]?[0-9]{1,9}) *$', 1) AS INT) AS elevation,
           try_cast(regexp_extract(temperature, '^ *([+-]?[0-9]{1,9}) *$', 1) AS INT) AS temperature,
           try_cast(regexp_extract(temperature_dewpoint, '^ *([+-]?[0-9]{1,9}) *$', 1) AS INT) AS temperature_dewpoint,
           try_cast(regexp_extract(wind_speed, '^ *([+-]?[0-9]{1,9}) *$', 1) AS INT) AS wind_speed,
           try_cast(regexp_extract(ceiling_height, '^ *([+-]?[0-9]{1,9}) *$', 1) AS INT) AS ceiling_height,
           try_cast(regexp_extract(visibility_distance, '^ *([+-]?[0-9]{1,9}) *$', 1) AS INT) AS visibility_distance,
           try_cast(regexp_extract(air_pressure, '^ *([+-]?[0-9]{1,9}) *$', 1) AS INT) AS air_pressure,
           try_cast(regexp_extract(aa1_depth, '^ *([+-]?[0-9]{1,9}) *$', 1) AS INT) AS aa1_depth,
           try_cast(regexp_extract(ga1_coverage_code, '^ *([+-]?[0-9]{1,9}) *$', 1) AS INT) AS ga1_coverage_code,
           try_cast(regexp_extract(wind_direction, '^ *([+-]?[0-9]{1,9}) *$', 1) AS INT) AS wind_direction,
           try_cast(regexp_extract(aa1_period_hours, '^ *([+-]?[0-9]{1,9}) *$', 1) AS INT) AS aa1_period_hours)
    FROM raw_observations
)
SELECT report_id, usaf_station, wban_station, source_year, obs_time, report_type, temperature_quality, received_at,
       CASE WHEN regexp_full_match(obs_date, '[0-9]{8}') THEN try_strptime(obs_date, '%Y%m%d')::DATE END AS utc_date,
       CASE WHEN regexp_full_match(obs_time, '[0-9]{1,4}')
             AND regexp_full_match(lpad(obs_time, 4, '0'), '([01].|2[0-3])[0-5].')
            THEN utc_date + try_strptime(lpad(obs_time, 4, '0'), '%H%M')::TIME END AS utc_time,
       nullif(latitude, 99999) / 1000 AS latitude,
       nullif(longitude, 999999) / 1000 AS longitude,
       nullif(elevation, 9999) / 1 AS elevation,
       nullif(temperature, 9999) / 10 AS temperature,
       nullif(temperature_dewpoint, 9999) / 10 AS temperature_dewpoint,
       nullif(wind_speed, 9999) / 10 AS wind_speed,
       nullif(ceiling_height, 99999) / 1 AS ceiling_height,
       nullif(visibility_distance, 999999) / 1 AS visibility_distance,
       nullif(air_pressure, 99999) / 10 AS air_pressure,
       nullif(aa1_depth, 9999) / 10 AS precip_mm,
       nullif(ga1_coverage_code, 99) / 1 AS sky_cover_percent,
       nullif(wind_direction, 999) / 1 AS wind_direction,
       aa1_period_hours
FROM numbers
