SELECT 'fact_coverage' AS "check", b.ingestion_date,
       coalesce(u.n, 0) = 0 AS passed, CAST(coalesce(u.n, 0) AS BIGINT) AS observed, CAST(0 AS BIGINT) AS expected
FROM (SELECT DISTINCT ingestion_date FROM visitor_events) b
LEFT JOIN (
    SELECT ingestion_date, count(*) AS n
    FROM (SELECT DISTINCT ingestion_date, event_date FROM stg_events WHERE event_date IS NOT NULL) t
    WHERE NOT EXISTS (SELECT 1 FROM fact_daily_events f WHERE f.date_key = t.event_date)
    GROUP BY 1
) u USING (ingestion_date)
