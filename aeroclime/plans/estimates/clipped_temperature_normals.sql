-- Each pass keeps the readings within three standard deviations, tested on whole tenths, until none drops out.
WITH RECURSIVE passes AS (
    SELECT usaf_station, wban_station, month(utc_time)::INT AS month, round(temperature * 10)::HUGEINT AS tenths,
           0 AS pass, NULL::BIGINT AS n_before
    FROM unique_timed_reports
    WHERE temperature IS NOT NULL
    UNION ALL
    SELECT usaf_station, wban_station, month, tenths, pass + 1, n
    FROM (
        SELECT *, count(*) OVER peers AS n, sum(tenths) OVER peers AS total, sum(tenths * tenths) OVER peers AS squares
        FROM passes
        WINDOW peers AS (PARTITION BY usaf_station, wban_station, month)
    )
    WHERE n IS DISTINCT FROM n_before
      AND (n * tenths - total) * (n * tenths - total) <= 9 * (n * squares - total * total)
), last_passes AS (
    SELECT *, count(*) FILTER (pass = 0) OVER peers AS n_values
    FROM passes
    WINDOW peers AS (PARTITION BY usaf_station, wban_station, month)
    QUALIFY pass = max(pass) OVER peers
)
SELECT usaf_station, wban_station, month, n_values, count(*) AS n_kept, avg(tenths) / 10 AS mean_temperature,
       stddev_pop(tenths) / 10 AS sd_temperature, min(tenths) / 10 AS min_temperature,
       max(tenths) / 10 AS max_temperature
FROM last_passes
GROUP BY ALL
