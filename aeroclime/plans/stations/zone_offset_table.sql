SELECT DISTINCT tz_name, utc_offset_h > min(utc_offset_h) OVER (PARTITION BY tz_name) AS is_dst, utc_offset_h
FROM zone_offset_periods
WHERE utc_end > TIMESTAMP '2024-01-01'
