, pairs AS (
    SELECT ingestion_date, event_date, count(*) AS n FROM stg_events GROUP BY 1, 2
)
SELECT b.ingestion_date,
       CAST(count(p.event_date) AS BIGINT) AS impacted_days,
       CAST(max(b.new_events) AS BIGINT) AS new_events,
       CAST(coalesce(sum((SELECT sum(q.n) FROM pairs q WHERE q.event_date = p.event_date AND q.ingestion_date <= b.ingestion_date)), 0) AS BIGINT) AS reread_events,
       min(p.event_date) AS oldest_day
FROM (SELECT ingestion_date, sum(n) AS new_events FROM pairs GROUP BY 1) b
LEFT JOIN pairs p ON p.ingestion_date = b.ingestion_date AND p.event_date IS NOT NULL
GROUP BY b.ingestion_date
