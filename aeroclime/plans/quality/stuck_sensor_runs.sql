WITH marked AS (
    SELECT *, temperature = lag(temperature) OVER series
              AND utc_time <= lag(utc_time) OVER series + INTERVAL 180 MINUTE AS repeats
    FROM unique_timed_reports
    WHERE temperature IS NOT NULL
    WINDOW series AS (PARTITION BY usaf_station, wban_station ORDER BY utc_time, report_id)
), numbered AS (
    SELECT *, count(*) FILTER (repeats IS NOT TRUE) OVER series AS run
    FROM marked
    WINDOW series AS (PARTITION BY usaf_station, wban_station ORDER BY utc_time, report_id)
)
SELECT usaf_station, wban_station, min(utc_time) AS run_start, max(utc_time) AS run_end, temperature,
       count(*) AS n_reports
FROM numbered
GROUP BY usaf_station, wban_station, run, temperature
HAVING run_end >= run_start + INTERVAL 12 HOUR
