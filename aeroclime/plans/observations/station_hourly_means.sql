SELECT usaf_station, wban_station, date_trunc('hour', utc_time) AS utc_hour, count(*) AS n_reports,
       avg(round(temperature * 10)) / 10 AS temperature,
       avg(round(temperature_dewpoint * 10)) / 10 AS temperature_dewpoint,
       avg(round(wind_speed * 10)) / 10 AS wind_speed,
       avg(round(ceiling_height * 10)) / 10 AS ceiling_height,
       avg(round(visibility_distance * 10)) / 10 AS visibility_distance,
       avg(round(air_pressure * 10)) / 10 AS air_pressure,
       avg(round(precip_mm * 10)) / 10 AS precip_mm,
       avg(round(sky_cover_percent * 10)) / 10 AS sky_cover_percent
FROM unique_timed_reports
GROUP BY ALL
