WITH files AS (
    SELECT file_name, count(*) FILTER (line_number > 1 AND line <> '') AS n_lines, arg_min(cells, line_number) AS header
    FROM staged_lines
    GROUP BY file_name
), judged AS (
    SELECT *,
           list_filter(['date', 'time', 'icao', 'temperature', 'temperature_dewpoint', 'wind_speed',
                        'ceiling_height', 'visibility_distance', 'air_pressure', 'precip_mm',
                        'sky_cover_percent'],
                       lambda name: NOT list_contains(header, name)) AS lacking
    FROM files
)
SELECT file_name,
       CASE WHEN file_name NOT LIKE '%.csv' THEN 'ignored'
            WHEN len(lacking) > 0 THEN 'unreadable'
            ELSE 'usable' END AS status,
       CASE WHEN status = 'unreadable' THEN array_to_string(lacking, ',') END AS missing_columns,
       CASE WHEN status = 'usable' THEN n_lines END AS n_rows
FROM judged
