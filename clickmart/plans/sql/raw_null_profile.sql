SELECT 'visitor_events' AS table_name, 'timestamp' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count_if("timestamp" IS NULL) AS BIGINT) AS null_count, CAST(NULL AS BIGINT) AS empty_count,
       CAST(count(DISTINCT "timestamp") AS BIGINT) AS distinct_count
FROM visitor_events
UNION ALL
SELECT 'visitor_events' AS table_name, 'visitorid' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count_if("visitorid" IS NULL) AS BIGINT) AS null_count, CAST(count_if("visitorid" = '') AS BIGINT) AS empty_count,
       CAST(count(DISTINCT "visitorid") AS BIGINT) AS distinct_count
FROM visitor_events
UNION ALL
SELECT 'visitor_events' AS table_name, 'event' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count_if("event" IS NULL) AS BIGINT) AS null_count, CAST(count_if("event" = '') AS BIGINT) AS empty_count,
       CAST(count(DISTINCT "event") AS BIGINT) AS distinct_count
FROM visitor_events
UNION ALL
SELECT 'visitor_events' AS table_name, 'itemid' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count_if("itemid" IS NULL) AS BIGINT) AS null_count, CAST(NULL AS BIGINT) AS empty_count,
       CAST(count(DISTINCT "itemid") AS BIGINT) AS distinct_count
FROM visitor_events
UNION ALL
SELECT 'visitor_events' AS table_name, 'transactionid' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count_if("transactionid" IS NULL) AS BIGINT) AS null_count, CAST(count_if("transactionid" = '') AS BIGINT) AS empty_count,
       CAST(count(DISTINCT "transactionid") AS BIGINT) AS distinct_count
FROM visitor_events
UNION ALL
SELECT 'visitor_events' AS table_name, 'ingestion_date' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count_if("ingestion_date" IS NULL) AS BIGINT) AS null_count, CAST(NULL AS BIGINT) AS empty_count,
       CAST(count(DISTINCT "ingestion_date") AS BIGINT) AS distinct_count
FROM visitor_events
UNION ALL
SELECT 'item_properties' AS table_name, 'timestamp' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count_if("timestamp" IS NULL) AS BIGINT) AS null_count, CAST(NULL AS BIGINT) AS empty_count,
       CAST(count(DISTINCT "timestamp") AS BIGINT) AS distinct_count
FROM item_properties
UNION ALL
SELECT 'item_properties' AS table_name, 'itemid' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count_if("itemid" IS NULL) AS BIGINT) AS null_count, CAST(NULL AS BIGINT) AS empty_count,
       CAST(count(DISTINCT "itemid") AS BIGINT) AS distinct_count
FROM item_properties
UNION ALL
SELECT 'item_properties' AS table_name, 'property' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count_if("property" IS NULL) AS BIGINT) AS null_count, CAST(count_if("property" = '') AS BIGINT) AS empty_count,
       CAST(count(DISTINCT "property") AS BIGINT) AS distinct_count
FROM item_properties
UNION ALL
SELECT 'item_properties' AS table_name, 'value' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count_if("value" IS NULL) AS BIGINT) AS null_count, CAST(count_if("value" = '') AS BIGINT) AS empty_count,
       CAST(count(DISTINCT "value") AS BIGINT) AS distinct_count
FROM item_properties
UNION ALL
SELECT 'item_properties' AS table_name, 'ingestion_date' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count_if("ingestion_date" IS NULL) AS BIGINT) AS null_count, CAST(NULL AS BIGINT) AS empty_count,
       CAST(count(DISTINCT "ingestion_date") AS BIGINT) AS distinct_count
FROM item_properties
UNION ALL
SELECT 'category_tree' AS table_name, 'categoryid' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count_if("categoryid" IS NULL) AS BIGINT) AS null_count, CAST(NULL AS BIGINT) AS empty_count,
       CAST(count(DISTINCT "categoryid") AS BIGINT) AS distinct_count
FROM category_tree
UNION ALL
SELECT 'category_tree' AS table_name, 'parentid' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count_if("parentid" IS NULL) AS BIGINT) AS null_count, CAST(NULL AS BIGINT) AS empty_count,
       CAST(count(DISTINCT "parentid") AS BIGINT) AS distinct_count
FROM category_tree
UNION ALL
SELECT 'category_tree' AS table_name, 'ingestion_date' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count_if("ingestion_date" IS NULL) AS BIGINT) AS null_count, CAST(NULL AS BIGINT) AS empty_count,
       CAST(count(DISTINCT "ingestion_date") AS BIGINT) AS distinct_count
FROM category_tree
