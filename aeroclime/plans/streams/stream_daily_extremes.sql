SELECT *
FROM daily_weather_corrected
JOIN (SELECT date, icao, max(received_at) AS last_received_at FROM corrected_reports GROUP BY ALL) USING (date, icao)
