SELECT * EXCLUDE (year) FROM hourly_weather
