WITH marked AS (
    SELECT *, lag(date) OVER (PARTITION BY icao ORDER BY date) IS DISTINCT FROM date - 1 AS opens
    FROM daily_weather_corrected
    WHERE min_temperature < 0
)
SELECT icao, first_date, max(date) AS last_date, count(*)::INT AS n_days, min(min_temperature) AS lowest_temperature
FROM (SELECT *, max(date) FILTER (opens) OVER (PARTITION BY icao ORDER BY date) AS first_date FROM marked)
GROUP BY ALL
