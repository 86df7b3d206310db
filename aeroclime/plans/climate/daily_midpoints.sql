SELECT *, round((min_temperature + max_temperature) / 2, 2) AS midpoint
FROM daily_weather_corrected
WHERE min_temperature IS NOT NULL
