WITH shared AS (
    SELECT DISTINCT a.station_order AS station_a, b.station_order AS station_b, utc_hour,
           a.temperature - b.temperature AS difference
    FROM nearby_hours a JOIN nearby_hours b USING (code, latitude, longitude, utc_hour)
    WHERE a.station_order < b.station_order
)
SELECT station_a, station_b, count(*) AS n_hours, avg(difference) AS mean_difference,
       sqrt(avg(difference ** 2)) AS rms_difference, max(abs(difference)) AS max_abs_difference
FROM shared
GROUP BY ALL
