WITH known AS (
    SELECT icao, utc_hour, temperature_c, lead(temperature_c) OVER series AS next_c,
           date_diff('hour', utc_hour, lead(utc_hour) OVER series) AS span
    FROM airport_hours
    WHERE temperature_c IS NOT NULL
    WINDOW series AS (PARTITION BY icao ORDER BY utc_hour)
)
SELECT icao, utc_hour, temperature_c, false AS is_filled FROM known
UNION ALL
SELECT icao, utc_hour + to_hours(step), (temperature_c * (span - step) + next_c * step) / span, true
FROM (SELECT *, unnest(range(1, span)) AS step FROM known WHERE span <= 7)
