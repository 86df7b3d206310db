WITH slots AS (
    SELECT usaf_station, wban_station, count(*) AS n_rows, count(DISTINCT report_id) AS n_reports,
           count(DISTINCT (temperature, temperature_dewpoint, wind_speed, ceiling_height, visibility_distance,
                           air_pressure, precip_mm, sky_cover_percent, wind_direction)) AS versions
    FROM typed_reports
    WHERE utc_time IS NOT NULL
    GROUP BY usaf_station, wban_station, utc_time, report_type
)
SELECT usaf_station, wban_station, sum(n_rows)::BIGINT AS n_rows, sum(n_reports)::BIGINT AS n_reports,
       sum(versions)::BIGINT AS n_versions, count(*) AS n_slots, count(*) FILTER (versions > 1) AS n_conflicts
FROM slots
GROUP BY ALL
