SELECT usaf_station, wban_station,
       lag(utc_time) OVER (PARTITION BY usaf_station, wban_station ORDER BY utc_time) AS gap_start,
       utc_time AS gap_end,
       date_diff('minute', gap_start, gap_end) AS gap_minutes
FROM (SELECT DISTINCT usaf_station, wban_station, utc_time FROM unique_timed_reports)
QUALIFY gap_minutes > 180
