SELECT event_type AS metric, CAST(sum(total_events) AS BIGINT) AS value
FROM fact_daily_events
WHERE date_key BETWEEN DATE '2015-05-01' AND DATE '2015-10-01' AND contains(event_type, 'view')
GROUP BY event_type
ORDER BY value DESC, metric
