WITH served AS (
    SELECT DISTINCT usaf, wban, icao, first(timezone) OVER (PARTITION BY icao ORDER BY station_order DESC) AS timezone
    FROM select_stations
    WHERE icao IN (SELECT icao FROM destination_airports WHERE code IS NOT NULL)
)
SELECT r.*, icao, timezone, timezone(known.name, timezone('UTC', utc_time)) AS local_date_time,
       local_date_time::DATE AS date
FROM typed_reports r
JOIN served ON usaf = usaf_station AND wban = wban_station
LEFT JOIN pg_timezone_names() known ON known.name = timezone
WHERE source_year IN (2023, 2024) AND utc_time IS NOT NULL
