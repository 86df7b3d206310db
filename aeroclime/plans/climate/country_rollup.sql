WITH placed AS (
    SELECT *, date_trunc('month', date)::DATE AS month,
           coalesce((SELECT min(country) FROM destination_airports a WHERE a.icao = d.icao), 'unknown') AS country
    FROM daily_weather_corrected d
)
SELECT CASE WHEN grouping(country) = 1 THEN 'all' WHEN grouping(month) = 1 THEN 'country' ELSE 'month' END AS level,
       country, month, count(DISTINCT icao) AS n_airports, count(*) AS n_airport_days,
       min(min_temperature) AS min_temperature, max(max_temperature) AS max_temperature,
       max(max_wind_speed) AS max_wind_speed
FROM placed
GROUP BY ROLLUP (country, month)
