SELECT station_order, usaf, wban, icao, year, format('{}-{}-{}.gz', usaf, wban, year) AS file_name
FROM (SELECT *, unnest([2023, 2024]) AS year FROM select_stations)
