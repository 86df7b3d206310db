SELECT DISTINCT * FROM typed_reports WHERE utc_time IS NOT NULL
