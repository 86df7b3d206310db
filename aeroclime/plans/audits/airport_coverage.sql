WITH trails AS (
    SELECT w.code, a.code AS listed_code, a.icao, station_order, usaf, wban,
           usaf <> '999999' AND wban <> '99999' AS is_valid,
           EXISTS (SELECT 1 FROM raw_observations
                   WHERE usaf = usaf_station AND wban = wban_station AND source_year IN (2023, 2024)) AS reports
    FROM wanted_airport_cells w
    LEFT JOIN airport_cells a ON a.code = w.code
    LEFT JOIN station_catalog s ON s.icao = a.icao
    WHERE w.code IS NOT NULL
), counted AS (
    SELECT code, count(listed_code) AS n_listed, count(icao) AS n_coded, count(station_order) AS n_entries,
           count(DISTINCT (usaf, wban)) FILTER (is_valid) AS n_stations,
           count(DISTINCT (usaf, wban)) FILTER (is_valid AND reports) AS n_reporting
    FROM trails
    GROUP BY code
)
SELECT code,
       CASE 0 WHEN n_listed THEN 'unknown_code' WHEN n_coded THEN 'no_icao' WHEN n_entries THEN 'no_station'
              WHEN n_stations THEN 'placeholder_only' WHEN n_reporting THEN 'no_reports' ELSE 'covered' END AS status,
       n_stations, n_reporting
FROM counted
