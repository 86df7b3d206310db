WITH named AS (
    SELECT l.file_name,
           nullif(nullif(l.cells[list_position(h.cells, 'date')], ''), 'NA') AS date,
           nullif(nullif(l.cells[list_position(h.cells, 'time')], ''), 'NA') AS time,
           nullif(nullif(l.cells[list_position(h.cells, 'icao')], ''), 'NA') AS icao,
           nullif(nullif(l.cells[list_position(h.cells, 'temperature')], ''), 'NA') AS temperature,
           nullif(nullif(l.cells[list_position(h.cells, 'temperature_dewpoint')], ''), 'NA') AS temperature_dewpoint,
           nullif(nullif(l.cells[list_position(h.cells, 'wind_speed')], ''), 'NA') AS wind_speed,
           nullif(nullif(l.cells[list_position(h.cells, 'ceiling_height')], ''), 'NA') AS ceiling_height,
           nullif(nullif(l.cells[list_position(h.cells, 'visibility_distance')], ''), 'NA') AS visibility_distance,
           nullif(nullif(l.cells[list_position(h.cells, 'air_pressure')], ''), 'NA') AS air_pressure,
           nullif(nullif(l.cells[list_position(h.cells, 'precip_mm')], ''), 'NA') AS precip_mm,
           nullif(nullif(l.cells[list_position(h.cells, 'sky_cover_percent')], ''), 'NA') AS sky_cover_percent
    FROM staged_lines l
    JOIN staged_lines h ON h.file_name = l.file_name AND h.line_number = 1
    WHERE l.line_number > 1 AND l.line <> ''
      AND l.file_name IN (SELECT file_name FROM check_staged_files WHERE status = 'usable')
), numbers AS (
    SELECT file_name, date, time, icao, try_cast(COLUMNS(* EXCLUDE (file_name, date, time, icao)) AS DOUBLE) FROM named
)
SELECT file_name,
       CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(date AS DATE) END AS date,
       repeat('0', 4 - length(time)) || time AS time,
       icao,
       CASE WHEN isfinite(temperature) THEN temperature END AS temperature,
       CASE WHEN isfinite(temperature_dewpoint) THEN temperature_dewpoint END AS temperature_dewpoint,
       CASE WHEN isfinite(wind_speed) THEN wind_speed END AS wind_speed,
       CASE WHEN isfinite(ceiling_height) THEN ceiling_height END AS ceiling_height,
       CASE WHEN isfinite(visibility_distance) THEN visibility_distance END AS visibility_distance,
       CASE WHEN isfinite(air_pressure) THEN air_pressure END AS air_pressure,
       CASE WHEN isfinite(precip_mm) THEN precip_mm END AS precip_mm,
       CASE WHEN isfinite(sky_cover_percent) THEN sky_cover_percent END AS sky_cover_percent
FROM numbers
