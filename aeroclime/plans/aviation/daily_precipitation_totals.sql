WITH hours AS (
    SELECT icao, date, date_trunc('hour', utc_time) AS utc_hour, max(precip_mm) AS depth
    FROM corrected_reports
    WHERE date IS NOT NULL AND precip_mm IS NOT NULL AND aa1_period_hours = 1
    GROUP BY ALL
)
SELECT icao, date, count(*)::INT AS n_hours, count(*) FILTER (depth > 0)::INT AS wet_hours, sum(depth) AS total_mm,
       max(depth) AS max_hourly_mm
FROM hours
GROUP BY ALL
