WITH times AS (
    SELECT usaf_station, wban_station, utc_time, min(visibility_distance) AS visibility
    FROM unique_timed_reports
    WHERE visibility_distance IS NOT NULL
    GROUP BY ALL
), marked AS (
    SELECT *, lag(visibility) OVER series < 1000 AND utc_time <= lag(utc_time) OVER series + INTERVAL 3 HOUR AS goes_on
    FROM times
    WINDOW series AS (PARTITION BY usaf_station, wban_station ORDER BY utc_time)
), started AS (
    SELECT *, max(utc_time) FILTER (goes_on IS NOT TRUE) OVER series AS episode_start
    FROM marked
    WHERE visibility < 1000
    WINDOW series AS (PARTITION BY usaf_station, wban_station ORDER BY utc_time)
)
SELECT usaf_station, wban_station, episode_start, max(utc_time) AS episode_end, count(*) AS n_times,
       min(visibility) AS min_visibility_m
FROM started
GROUP BY ALL
