SELECT line_id,
       substr(record_text, 5, 6) AS usaf_station,
       substr(record_text, 11, 5) AS wban_station,
       substr(record_text, 16, 8) AS obs_date,
       substr(record_text, 24, 4) AS obs_time,
       substr(record_text, 29, 6) AS latitude,
       substr(record_text, 35, 7) AS longitude,
       substr(record_text, 47, 5) AS elevation,
       substr(record_text, 61, 3) AS wind_direction,
       substr(record_text, 66, 4) AS wind_speed,
       substr(record_text, 71, 5) AS ceiling_height,
       substr(record_text, 79, 6) AS visibility_distance,
       substr(record_text, 88, 5) AS temperature,
       substr(record_text, 94, 5) AS temperature_dewpoint,
       substr(record_text, 100, 5) AS air_pressure
FROM record_feed
WHERE length(record_text) >= 105
