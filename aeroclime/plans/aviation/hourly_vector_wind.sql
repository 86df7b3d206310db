SELECT usaf_station, wban_station, date_trunc('hour', utc_time) AS utc_hour, count(*) AS n_reports,
       avg(if(wind_speed = 0, 0, -wind_speed * sin(radians(wind_direction)))) AS east_ms,
       avg(if(wind_speed = 0, 0, -wind_speed * cos(radians(wind_direction)))) AS north_ms,
       sqrt(east_ms ** 2 + north_ms ** 2) AS vector_speed_ms,
       avg(wind_speed) AS mean_speed_ms
FROM wind_reports
GROUP BY usaf_station, wban_station, utc_hour
