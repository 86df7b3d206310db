SELECT tz_name, is_dst, utc_offset_h, (SELECT count(*) FROM select_stations WHERE timezone = tz_name) AS n_stations
FROM zone_offsets
WHERE tz_name IN (SELECT timezone FROM select_stations)
