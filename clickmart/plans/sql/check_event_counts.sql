SELECT 'event_counts' AS "check", b.ingestion_date,
       coalesce(s.n, 0) = coalesce(k.n, 0) AS passed,
       CAST(coalesce(s.n, 0) AS BIGINT) AS observed, CAST(coalesce(k.n, 0) AS BIGINT) AS expected
FROM (SELECT DISTINCT ingestion_date FROM visitor_events) b
LEFT JOIN (SELECT ingestion_date, count(*) AS n FROM stg_events GROUP BY 1) s USING (ingestion_date)
LEFT JOIN (SELECT ingestion_date, count(*) AS n FROM (
               SELECT DISTINCT ingestion_date, "timestamp", visitorid, itemid, coalesce(transactionid, '')
               FROM visitor_events) GROUP BY 1) k USING (ingestion_date)
