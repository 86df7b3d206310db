WITH marked AS (
    SELECT *, [latitude, longitude, elevation]
              IS DISTINCT FROM lag([latitude, longitude, elevation]) OVER series AS moved
    FROM unique_timed_reports
    WHERE latitude + longitude + elevation IS NOT NULL
    WINDOW series AS (PARTITION BY usaf_station, wban_station ORDER BY utc_time, report_id)
), numbered AS (
    SELECT *, count(*) FILTER (moved) OVER series AS version
    FROM marked
    WINDOW series AS (PARTITION BY usaf_station, wban_station ORDER BY utc_time, report_id)
)
SELECT usaf_station, wban_station, version, latitude, longitude, elevation, min(utc_time) AS valid_from,
       lead(min(utc_time)) OVER (PARTITION BY usaf_station, wban_station ORDER BY version) AS valid_to,
       count(*) AS n_reports
FROM numbered
GROUP BY usaf_station, wban_station, version, latitude, longitude, elevation
