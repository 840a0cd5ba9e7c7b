SELECT min(date_key) AS min_date, max(date_key) AS max_date, CAST(count(*) AS BIGINT) AS row_count FROM fact_daily_events
