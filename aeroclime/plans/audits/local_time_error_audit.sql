WITH compared AS (
    SELECT timezone, local_date_time, utc_time + to_seconds(3600 * (
               SELECT min(utc_offset_h) FROM zone_offsets
               WHERE tz_name = timezone AND is_dst
                   = (utc_date BETWEEN '2023-03-12' AND '2023-11-05' OR utc_date BETWEEN '2024-03-10' AND '2024-11-03')
           )) AS fixed_time
    FROM corrected_reports
    WHERE local_date_time IS NOT NULL
)
SELECT timezone, count(*) AS n_rows,
       count(*) FILTER (fixed_time IS NULL) AS n_no_offset,
       count(*) FILTER (fixed_time <> local_date_time) AS n_wrong_time,
       count(*) FILTER (fixed_time::DATE <> local_date_time::DATE) AS n_wrong_date
FROM compared
GROUP BY timezone
