SELECT icao, month(local_date_time)::INT AS local_month, hour(local_date_time)::INT AS local_hour,
       count(*) AS n_hours, avg(temperature_c) AS mean_temperature, median(temperature_c) AS median_temperature,
       avg(wind_speed_ms) AS mean_wind_speed
FROM hourly_weather_local_corrected
WHERE local_date_time IS NOT NULL
GROUP BY ALL
