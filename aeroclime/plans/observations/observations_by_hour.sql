SELECT *, CASE WHEN time <> '' AND regexp_matches(lpad(time, 4, '0'), '^[0-9]{2}')
               THEN left(lpad(time, 4, '0'), 2) ELSE 'NA' END || ':00' AS time_utc
FROM distinct_observations
