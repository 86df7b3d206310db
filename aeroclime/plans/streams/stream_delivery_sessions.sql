WITH marked AS (
    SELECT *, coalesce(received_at > lag(received_at) OVER arrivals + INTERVAL 6 HOUR, true) AS opens
    FROM (SELECT DISTINCT report_id, usaf_station, wban_station, received_at FROM raw_observations)
    WINDOW arrivals AS (PARTITION BY usaf_station, wban_station ORDER BY received_at, report_id)
), numbered AS (
    SELECT *, sum(opens::INT) OVER (PARTITION BY usaf_station, wban_station ORDER BY received_at, report_id) AS spell
    FROM marked
)
SELECT usaf_station, wban_station, min(received_at) AS first_received_at, max(received_at) AS last_received_at,
       count(*) AS n_reports
FROM numbered
GROUP BY usaf_station, wban_station, spell
