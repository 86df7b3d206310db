SELECT report_id, usaf_station, wban_station, utc_time, temperature,
       lag(temperature) OVER series AS previous_temperature, lead(temperature) OVER series AS next_temperature
FROM unique_timed_reports
WHERE temperature IS NOT NULL
WINDOW series AS (PARTITION BY usaf_station, wban_station ORDER BY utc_time, report_id)
QUALIFY lag(utc_time) OVER series >= utc_time - INTERVAL 180 MINUTE
    AND lead(utc_time) OVER series <= utc_time + INTERVAL 180 MINUTE
    AND (round(temperature - previous_temperature, 1) > 8 AND round(temperature - next_temperature, 1) > 8
      OR round(previous_temperature - temperature, 1) > 8 AND round(next_temperature - temperature, 1) > 8)
