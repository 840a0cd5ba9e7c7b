, candidates AS (
    SELECT ingestion_date,
           md5(concat_ws('::', CAST("timestamp" AS VARCHAR), visitorid, CAST(itemid AS VARCHAR), coalesce(transactionid, ''))) AS event_id,
           min(lower(event)) AS event_type,
           itemid AS item_id,
           CAST(make_timestamp(("timestamp" // 1000) * 1000000) AS DATE) AS event_date
    FROM visitor_events
    GROUP BY ingestion_date, "timestamp", visitorid, itemid, coalesce(transactionid, '')
),
winners AS (
    SELECT DISTINCT itemid, property, ingestion_date FROM item_properties
),
checked AS (
    SELECT 'stg_events' AS table_name,
           count_if(event_id IS NULL) AS null_keys,
           (SELECT count(*) FROM (SELECT event_id FROM candidates WHERE event_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) AS duplicate_keys
    FROM candidates
    UNION ALL
    SELECT 'stg_item_properties', count_if(itemid IS NULL OR property IS NULL), 0 FROM winners
    UNION ALL
    SELECT 'stg_category_tree',
           count_if(categoryid IS NULL),
           (SELECT count(*) FROM (SELECT ingestion_date, categoryid FROM category_tree WHERE categoryid IS NOT NULL GROUP BY 1, 2 HAVING count(*) > 1))
    FROM category_tree
    UNION ALL
    SELECT 'dim_date', count_if(event_date IS NULL), 0
    FROM (SELECT DISTINCT ingestion_date, event_date FROM candidates)
    UNION ALL
    SELECT 'dim_item', count_if(itemid IS NULL), 0 FROM winners WHERE property = 'categoryid'
    UNION ALL
    SELECT 'fact_daily_events', count_if(event_type IS NULL), 0
    FROM (SELECT DISTINCT event_date, event_type FROM candidates WHERE event_date IS NOT NULL)
    UNION ALL
    SELECT 'fact_item_daily', count_if(item_id IS NULL), 0
    FROM (SELECT DISTINCT event_date, item_id FROM candidates WHERE event_date IS NOT NULL)
)
SELECT table_name, CAST(null_keys AS BIGINT) AS null_keys, CAST(duplicate_keys AS BIGINT) AS duplicate_keys,
       null_keys = 0 AND duplicate_keys = 0 AS passed
FROM checked
