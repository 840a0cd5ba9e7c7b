SELECT CAST(ingestion_date - event_date AS INTEGER) AS lateness_days,
       CAST(count(*) AS BIGINT) AS events,
       CAST(count(DISTINCT ingestion_date) AS BIGINT) AS batches,
       CAST(count(DISTINCT event_date) AS BIGINT) AS event_days
FROM stg_events
WHERE event_date IS NOT NULL
GROUP BY 1
