SELECT 'event_ts_not_null' AS "check", b.ingestion_date,
       coalesce(s.n, 0) = 0 AS passed, CAST(coalesce(s.n, 0) AS BIGINT) AS observed, CAST(0 AS BIGINT) AS expected
FROM (SELECT DISTINCT ingestion_date FROM visitor_events) b
LEFT JOIN (SELECT ingestion_date, count_if(event_ts IS NULL) AS n FROM stg_events GROUP BY 1) s USING (ingestion_date)
