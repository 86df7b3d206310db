SELECT icao, date, count(*) OVER peers AS n_days, midpoint, avg(midpoint) OVER peers AS normal,
       midpoint - normal AS anomaly,
       CASE WHEN count(DISTINCT midpoint) OVER peers > 1 THEN anomaly / stddev_samp(midpoint) OVER peers END AS z_score
FROM daily_midpoints
WINDOW peers AS (PARTITION BY icao, month(date))
