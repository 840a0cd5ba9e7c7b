SELECT * FROM fact_daily_events
