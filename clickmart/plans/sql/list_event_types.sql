SELECT DISTINCT event_type FROM fact_daily_events ORDER BY event_type
