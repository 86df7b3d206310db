SELECT *
FROM nearby_stations JOIN station_hourly_means ON usaf = usaf_station AND wban = wban_station
WHERE temperature IS NOT NULL
