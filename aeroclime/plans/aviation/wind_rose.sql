SELECT usaf_station, wban_station,
       if(wind_speed = 0, -1, round(wind_direction / 30) * 30 % 360)::INT AS sector,
       CASE WHEN wind_speed = 0 THEN 0 WHEN wind_speed < 3 THEN 1 WHEN wind_speed < 6 THEN 2
            WHEN wind_speed < 10 THEN 3 ELSE 4 END AS speed_class,
       count(*) AS n_reports,
       count(*) / sum(count(*)) OVER (PARTITION BY usaf_station, wban_station) AS share
FROM wind_reports
GROUP BY usaf_station, wban_station, sector, speed_class
