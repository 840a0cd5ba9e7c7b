SELECT r.ingestion_date,
       CAST(r.raw_rows AS BIGINT) AS raw_rows,
       CAST(k.keys AS BIGINT) AS staged_events,
       CAST(r.raw_rows - k.keys AS BIGINT) AS removed_rows,
       CAST(r.raw_rows - w.whole AS BIGINT) AS exact_repeats,
       CAST(k.conflicts AS BIGINT) AS type_conflicts
FROM (SELECT ingestion_date, count(*) AS raw_rows FROM visitor_events GROUP BY 1) r
JOIN (SELECT ingestion_date, count(*) AS whole FROM (SELECT DISTINCT * FROM visitor_events) GROUP BY 1) w USING (ingestion_date)
JOIN (SELECT ingestion_date, count(*) AS keys, count_if(types > 1) AS conflicts FROM (
          SELECT ingestion_date, "timestamp", visitorid, itemid, coalesce(transactionid, ''),
                 count(DISTINCT lower(event)) AS types
          FROM visitor_events GROUP BY 1, 2, 3, 4, 5) GROUP BY 1) k USING (ingestion_date)
