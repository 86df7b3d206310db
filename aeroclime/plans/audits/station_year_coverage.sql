WITH reported AS (
    SELECT usaf_station AS usaf, wban_station AS wban, source_year AS year, count(*) AS reports,
           count(DISTINCT date_trunc('hour', utc_time)) FILTER (year(utc_time) = source_year) AS hours
    FROM typed_reports
    GROUP BY ALL
)
SELECT station_order, usaf, wban, icao, year,
       coalesce(reports, 0) AS n_rows,
       if(n_rows = 0, 'empty', 'present') AS status,
       coalesce(hours, 0) AS n_hours,
       n_hours / if(year = 2023, 8760, 8784) AS coverage
FROM (SELECT *, 2023 AS year FROM select_stations UNION ALL SELECT *, 2024 FROM select_stations)
LEFT JOIN reported USING (usaf, wban, year)
