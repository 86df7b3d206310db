-- Values are summed as whole millionths, which is exact for up to six decimals.
SELECT file_name, date, icao, if(regexp_matches(time, '^[0-9]{2}'), left(time, 2), 'NA') || ':00' AS time_utc,
       CASE WHEN count(temperature) = count(*)
            THEN round_even(sum(round(temperature * 1e6)) / (count(*) * 1e4), 0) / 100 END AS temperature_c,
       CASE WHEN count(temperature_dewpoint) = count(*)
            THEN round_even(sum(round(temperature_dewpoint * 1e6)) / (count(*) * 1e4), 0) / 100 END AS dewpoint_c,
       CASE WHEN count(wind_speed) = count(*)
            THEN round_even(sum(round(wind_speed * 1e6)) / (count(*) * 1e4), 0) / 100 END AS wind_speed_ms,
       CASE WHEN count(ceiling_height) = count(*)
            THEN round_even(sum(round(ceiling_height * 1e6)) / (count(*) * 1e4), 0) / 100 END AS ceiling_height_m,
       CASE WHEN count(visibility_distance) = count(*)
            THEN round_even(sum(round(visibility_distance * 1e6)) / (count(*) * 1e4), 0) / 100 END AS visibility_m,
       CASE WHEN count(air_pressure) = count(*)
            THEN round_even(sum(round(air_pressure * 1e6)) / (count(*) * 1e4), 0) / 100 END AS air_pressure_,
       CASE WHEN count(precip_mm) = count(*)
            THEN round_even(sum(round(precip_mm * 1e6)) / (count(*) * 1e4), 0) / 100 END AS precip_mm,
       CASE WHEN count(sky_cover_percent) = count(*)
            THEN round_even(sum(round(sky_cover_percent * 1e6)) / (count(*) * 1e4), 0) / 100 END AS sky_cover_percent
FROM compact_staged_files
GROUP BY file_name, date, icao, time_utc
