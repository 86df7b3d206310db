WITH numbers AS (
    SELECT line_id, usaf_station, wban_station, obs_date, obs_time, received_at,
           try_cast(regexp_extract(temperature, '^ *([+-]?[0-9]{1,9}) *$', 1) AS INT) AS temperature,
           try_cast(regexp_extract(temperature_dewpoint, '^ *([+-]?[0-9]{1,9}) *$', 1) AS INT) AS temperature_dewpoint,
           try_cast(regexp_extract(wind_speed, '^ *([+-]?[0-9]{1,9}) *$', 1) AS INT) AS wind_speed,
           try_cast(regexp_extract(ceiling_height, '^ *([+-]?[0-9]{1,9}) *$', 1) AS INT) AS ceiling_height,
           try_cast(regexp_extract(visibility_distance, '^ *([+-]?[0-9]{1,9}) *$', 1) AS INT) AS visibility_distance,
           try_cast(regexp_extract(air_pressure, '^ *([+-]?[0-9]{1,9}) *$', 1) AS INT) AS air_pressure,
           try_cast(regexp_extract(aa1_depth, '^ *([+-]?[0-9]{1,9}) *$', 1) AS INT) AS aa1_depth,
           try_cast(regexp_extract(ga1_coverage_code, '^ *([+-]?[0-9]{1,9}) *$', 1) AS INT) AS ga1_coverage_code,
           try_cast(regexp_extract(wind_direction, '^ *([+-]?[0-9]{1,9}) *$', 1) AS INT) AS wind_direction
    FROM validate_records
    JOIN (SELECT DISTINCT line_id, received_at FROM record_feed) USING (line_id)
    JOIN (SELECT DISTINCT * FROM decode_mandatory_fields) USING (line_id)
    JOIN (SELECT DISTINCT * FROM decode_optional_groups) USING (line_id)
    WHERE status = 'valid'
)
SELECT line_id, usaf_station, wban_station, try_strptime(obs_date || obs_time, '%Y%m%d%H%M') AS utc_time, received_at,
       nullif(temperature, 9999) / 10 AS temperature,
       nullif(temperature_dewpoint, 9999) / 10 AS temperature_dewpoint,
       nullif(wind_speed, 9999) / 10 AS wind_speed,
       nullif(ceiling_height, 99999) / 1 AS ceiling_height,
       nullif(visibility_distance, 999999) / 1 AS visibility_distance,
       nullif(air_pressure, 99999) / 10 AS air_pressure,
       nullif(aa1_depth, 9999) / 10 AS precip_mm,
       nullif(ga1_coverage_code, 99) / 1 AS sky_cover_percent,
       nullif(wind_direction, 999) / 1 AS wind_direction
FROM numbers
