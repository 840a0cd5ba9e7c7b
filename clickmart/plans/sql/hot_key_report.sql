-- standalone
WITH visitors AS (
    SELECT ingestion_date, visitorid, count(*) AS n,
           row_number() OVER (PARTITION BY ingestion_date ORDER BY count(*) DESC, visitorid) AS place
    FROM visitor_events WHERE visitorid IS NOT NULL GROUP BY 1, 2
),
items AS (
    SELECT ingestion_date, itemid, count(*) AS n,
           row_number() OVER (PARTITION BY ingestion_date ORDER BY count(*) DESC, itemid) AS place
    FROM visitor_events WHERE itemid IS NOT NULL GROUP BY 1, 2
),
batches AS (SELECT ingestion_date, count(*) AS raw_rows FROM visitor_events GROUP BY 1)
SELECT b.ingestion_date, raw_rows, visitorid AS top_visitor, coalesce(v.n, 0) AS visitor_rows,
       coalesce(v.n, 0) / raw_rows AS visitor_share, itemid AS top_item, coalesce(i.n, 0) AS item_rows,
       coalesce(i.n, 0) / raw_rows AS item_share
FROM batches b
LEFT JOIN visitors v ON v.ingestion_date = b.ingestion_date AND v.place = 1
LEFT JOIN items i ON i.ingestion_date = b.ingestion_date AND i.place = 1
