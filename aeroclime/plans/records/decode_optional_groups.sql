WITH sections AS (
    SELECT line_id, regexp_extract(substr(record_text, 106), '(?s)^(ADD.*?)(REM|EQD|QNN|$)', 1) AS section
    FROM record_feed
    WHERE length(record_text) >= 105
)
SELECT line_id,
       nullif(regexp_extract(section, '(?s)AA1([0-9]{6})..', 1)[1:2], '') AS aa1_period_hours,
       nullif(regexp_extract(section, '(?s)AA1([0-9]{6})..', 1)[3:6], '') AS aa1_depth,
       nullif(regexp_extract(section, '(?s)GA1([0-9]{2}).[+-][0-9]{5}....', 1), '') AS ga1_coverage_code
FROM sections
