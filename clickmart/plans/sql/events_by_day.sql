SELECT date_key AS time, event_type AS metric, total_events
FROM fact_daily_events
WHERE date_key BETWEEN DATE '2015-05-01' AND DATE '2015-10-01' AND contains(event_type, 'view')
ORDER BY time, metric
