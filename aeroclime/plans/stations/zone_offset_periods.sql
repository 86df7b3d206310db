WITH probes AS (
    SELECT tz_name, unnest(range(TIMESTAMP '2023-01-01', TIMESTAMP '2025-01-01', INTERVAL 30 MINUTE)) AS utc_start
    FROM (SELECT DISTINCT tz_name FROM zone_polygons WHERE tz_name IN (SELECT name FROM pg_timezone_names()))
), offsets AS (
    SELECT *, epoch(timezone(tz_name, timezone('UTC', utc_start)) - utc_start) / 3600 AS utc_offset_h FROM probes
), changes AS (
    SELECT * FROM offsets
    QUALIFY utc_offset_h IS DISTINCT FROM lag(utc_offset_h) OVER (PARTITION BY tz_name ORDER BY utc_start)
)
SELECT tz_name, utc_start,
       lead(utc_start, 1, TIMESTAMP '2025-01-01') OVER (PARTITION BY tz_name ORDER BY utc_start) AS utc_end,
       utc_offset_h, utc_offset_h > min(utc_offset_h) OVER (PARTITION BY tz_name) AS is_dst
FROM changes
