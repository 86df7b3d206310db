SELECT * EXCLUDE (usaf_station, wban_station, year) FROM daily_weather
