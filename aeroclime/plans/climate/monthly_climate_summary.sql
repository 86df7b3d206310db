SELECT icao, date_trunc('month', date)::DATE AS month, count(*)::INT AS n_days,
       avg(min_temperature) AS mean_min, avg(max_temperature) AS mean_max,
       min(min_temperature) AS lowest, max(max_temperature) AS highest,
       count(*) FILTER (min_temperature < 0)::INT AS frost_days,
       sum(if(midpoint < 18, 18 - midpoint, 0)) AS heating_degree_days,
       sum(if(midpoint > 18, midpoint - 18, 0)) AS cooling_degree_days
FROM daily_midpoints
GROUP BY ALL
