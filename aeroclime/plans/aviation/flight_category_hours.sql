WITH hours AS (
    SELECT icao, date_trunc('hour', utc_time) AS utc_hour,
           CASE WHEN min(ceiling_height) < 152 OR min(visibility_distance) < 1609 THEN 'LIFR'
                WHEN min(ceiling_height) < 305 OR min(visibility_distance) < 4828 THEN 'IFR'
                WHEN min(ceiling_height) <= 914 OR min(visibility_distance) <= 8047 THEN 'MVFR'
                ELSE 'VFR' END AS category
    FROM corrected_reports
    WHERE ceiling_height IS NOT NULL OR visibility_distance IS NOT NULL
    GROUP BY icao, utc_hour
)
SELECT icao, date_trunc('month', utc_hour)::DATE AS month,
       count(*) FILTER (category = 'LIFR') AS lifr_hours,
       count(*) FILTER (category = 'IFR') AS ifr_hours,
       count(*) FILTER (category = 'MVFR') AS mvfr_hours,
       count(*) FILTER (category = 'VFR') AS vfr_hours
FROM hours
GROUP BY ALL
