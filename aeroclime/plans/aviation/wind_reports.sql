SELECT * FROM unique_timed_reports WHERE wind_speed = 0 OR (wind_speed > 0 AND wind_direction BETWEEN 0 AND 360)
