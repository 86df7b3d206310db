SELECT report_id, 'temperature_range' AS rule, usaf_station, wban_station, utc_time,
       temperature AS value
FROM typed_reports WHERE temperature NOT BETWEEN -93.2 AND 61.8
UNION
SELECT report_id, 'wind_range' AS rule, usaf_station, wban_station, utc_time,
       wind_speed AS value
FROM typed_reports WHERE wind_speed NOT BETWEEN 0 AND 90
UNION
SELECT report_id, 'pressure_range' AS rule, usaf_station, wban_station, utc_time,
       air_pressure AS value
FROM typed_reports WHERE air_pressure NOT BETWEEN 860 AND 1090
UNION
SELECT report_id, 'dewpoint_above_temperature' AS rule, usaf_station, wban_station, utc_time,
       temperature_dewpoint AS value
FROM typed_reports WHERE temperature_dewpoint > temperature
UNION
SELECT report_id, 'temperature_flagged' AS rule, usaf_station, wban_station, utc_time,
       temperature AS value
FROM typed_reports WHERE temperature IS NOT NULL AND temperature_quality IN ('2', '3', '6', '7')
