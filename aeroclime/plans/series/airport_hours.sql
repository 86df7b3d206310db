SELECT *, date + time_utc::TIME AS utc_hour FROM hourly_weather_corrected
