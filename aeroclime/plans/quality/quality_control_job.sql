WITH versions AS (
    SELECT * FROM apply_report_corrections
    JOIN (SELECT report_id, temperature_quality FROM unique_timed_reports) USING (report_id)
), compared AS (
    SELECT *, round(temperature - lag(temperature) OVER series, 1) AS rise,
           round(temperature - lead(temperature) OVER series, 1) AS fall,
           utc_time <= lag(utc_time) OVER series + INTERVAL 180 MINUTE AS follows,
           utc_time >= lead(utc_time) OVER series - INTERVAL 180 MINUTE AS precedes
    FROM versions
    WHERE temperature IS NOT NULL
    WINDOW series AS (PARTITION BY usaf_station, wban_station ORDER BY utc_time, report_id)
), numbered AS (
    SELECT *, count(*) FILTER ((follows AND rise = 0) IS NOT TRUE) OVER series AS run
    FROM compared
    WINDOW series AS (PARTITION BY usaf_station, wban_station ORDER BY utc_time, report_id)
), faults AS (
    SELECT report_id, follows AND precedes AND (least(rise, fall) > 8 OR greatest(rise, fall) < -8) AS is_spike,
           max(utc_time) OVER whole >= min(utc_time) OVER whole + INTERVAL 12 HOUR AS is_stuck
    FROM numbered
    WINDOW whole AS (PARTITION BY usaf_station, wban_station, run)
), judged AS (
    SELECT *, if(temperature_dewpoint > temperature, 'dewpoint_above_temperature', NULL) AS of_dewpoint,
           if(air_pressure NOT BETWEEN 860 AND 1090, 'pressure_range', NULL) AS of_pressure,
           nullif(concat_ws(',',
               if(temperature IS NOT NULL AND temperature_quality IN ('2', '3', '6', '7'), 'temperature_flagged', NULL),
               if(temperature NOT BETWEEN -93.2 AND 61.8, 'temperature_range', NULL),
               if(is_spike, 'temperature_spike', NULL), if(is_stuck, 'temperature_stuck', NULL)), '') AS of_temperature,
           if(wind_speed NOT BETWEEN 0 AND 90, 'wind_range', NULL) AS of_wind
    FROM versions LEFT JOIN faults USING (report_id)
)
SELECT usaf_station, wban_station, utc_time, report_type, report_id,
       if(of_temperature IS NULL, temperature, NULL) AS temperature,
       if(of_dewpoint IS NULL, temperature_dewpoint, NULL) AS temperature_dewpoint,
       if(of_wind IS NULL, wind_speed, NULL) AS wind_speed, ceiling_height, visibility_distance,
       if(of_pressure IS NULL, air_pressure, NULL) AS air_pressure, precip_mm, sky_cover_percent, wind_direction,
       nullif(concat_ws(',', of_dewpoint, of_pressure, of_temperature, of_wind), '') AS failed_checks
FROM judged
