WITH judged AS (
    SELECT *,
           CASE WHEN date IS NULL THEN 'bad_date'
                WHEN NOT EXISTS (
                    SELECT 1 FROM select_stations s JOIN zone_offsets ON tz_name = timezone
                    WHERE s.icao IS NOT DISTINCT FROM c.icao AND is_dst
                        = (date BETWEEN '2023-03-12' AND '2023-11-05' OR date BETWEEN '2024-03-10' AND '2024-11-03')
                ) THEN 'no_offset'
                WHEN report_id IN (SELECT report_id FROM localize_observations) THEN 'kept'
                ELSE 'fractional' END AS fate
    FROM clean_observations c
)
SELECT usaf_station, wban_station, year, icao, count(*) AS n_rows,
       count(*) FILTER (fate = 'bad_date') AS n_bad_date,
       count(*) FILTER (fate = 'no_offset') AS n_no_offset,
       count(*) FILTER (fate = 'fractional') AS n_fractional,
       count(*) FILTER (fate = 'kept') AS n_kept
FROM judged
GROUP BY ALL
