SELECT a.icao, month(a.date)::INT AS month, count(*)::INT AS n_pairs, avg(a.midpoint) AS mean_2023,
       avg(b.midpoint) AS mean_2024, avg(b.midpoint - a.midpoint) AS change
FROM daily_midpoints a
JOIN daily_midpoints b ON a.icao = b.icao AND month(a.date) = month(b.date) AND day(a.date) = day(b.date)
WHERE year(a.date) = 2023 AND year(b.date) = 2024
GROUP BY ALL
