SELECT icao, 'hottest' AS category,
       row_number() OVER (PARTITION BY icao ORDER BY max_temperature DESC, date)::INT AS place,
       date, max_temperature AS value
FROM daily_weather_corrected WHERE max_temperature IS NOT NULL QUALIFY place <= 5
UNION ALL
SELECT icao, 'coldest' AS category,
       row_number() OVER (PARTITION BY icao ORDER BY min_temperature, date)::INT AS place,
       date, min_temperature AS value
FROM daily_weather_corrected WHERE min_temperature IS NOT NULL QUALIFY place <= 5
UNION ALL
SELECT icao, 'windiest' AS category,
       row_number() OVER (PARTITION BY icao ORDER BY max_wind_speed DESC, date)::INT AS place,
       date, max_wind_speed AS value
FROM daily_weather_corrected WHERE max_wind_speed IS NOT NULL QUALIFY place <= 5
