SELECT d.year, d.month, d.month_name, f.event_type,
       CAST(sum(f.total_events) AS BIGINT) AS total_events, CAST(count(DISTINCT f.date_key) AS BIGINT) AS days
FROM fact_daily_events f JOIN dim_date d USING (date_key)
GROUP BY 1, 2, 3, 4
