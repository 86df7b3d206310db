SELECT station_order, usaf, wban, station_name, icao, s.lat, s.lon, timezone
FROM station_catalog s JOIN lookup_timezone USING (station_order)
WHERE usaf <> '999999' AND wban <> '99999'
  AND EXISTS (SELECT 1 FROM destination_airports d WHERE d.icao IS NOT DISTINCT FROM s.icao)
