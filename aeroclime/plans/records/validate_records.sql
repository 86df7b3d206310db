SELECT line_id,
       CASE WHEN record_text IS NULL OR record_text = '' THEN 'missing'
            WHEN length(record_text) < 105 THEN 'too_short'
            WHEN record_text[1:4] <> printf('%04d', length(record_text) - 105) THEN 'bad_length'
            WHEN NOT regexp_full_match(record_text[16:23], '[0-9]{8}')
              OR try_strptime(record_text[16:23], '%Y%m%d') IS NULL THEN 'bad_date'
            WHEN NOT regexp_full_match(record_text[24:27], '([01][0-9]|2[0-3])[0-5][0-9]') THEN 'bad_time'
            WHEN NOT EXISTS (SELECT 1 FROM station_catalog WHERE usaf = record_text[5:10] AND wban = record_text[11:15])
                 THEN 'unknown_station'
            ELSE 'valid' END AS status,
       n_copies
FROM (SELECT line_id, min(record_text) AS record_text, count(*) AS n_copies FROM record_feed GROUP BY line_id)
