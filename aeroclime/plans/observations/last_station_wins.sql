SELECT DISTINCT usaf_station, wban_station, source_year AS year, icao, station_order
FROM raw_observations JOIN select_stations ON usaf = usaf_station AND wban = wban_station
WHERE source_year IN (2023, 2024)
QUALIFY station_order = max(station_order) OVER (PARTITION BY icao, source_year)
