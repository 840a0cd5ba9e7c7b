, batches AS (
    SELECT ingestion_date FROM visitor_events
    UNION SELECT ingestion_date FROM item_properties
    UNION SELECT ingestion_date FROM category_tree
),
ev AS (
    SELECT ingestion_date, count(*) AS raw_events FROM visitor_events GROUP BY 1
),
keys AS (
    SELECT ingestion_date, count(*) AS staged_events,
           count(DISTINCT CAST(make_timestamp(("timestamp" // 1000) * 1000000) AS DATE)) AS impacted_days
    FROM (SELECT DISTINCT ingestion_date, "timestamp", visitorid, itemid, coalesce(transactionid, '') FROM visitor_events)
    GROUP BY 1
),
props AS (
    SELECT ingestion_date, count(*) AS raw_properties FROM item_properties GROUP BY 1
),
prop_keys AS (
    SELECT ingestion_date, count(*) AS property_keys,
           count(DISTINCT itemid) FILTER (WHERE property = 'categoryid') AS items_recategorized
    FROM (SELECT DISTINCT ingestion_date, itemid, property FROM item_properties)
    GROUP BY 1
),
tree AS (
    SELECT ingestion_date, count(*) AS tree_rows FROM category_tree GROUP BY 1
)
SELECT b.ingestion_date,
       CAST(coalesce(ev.raw_events, 0) AS BIGINT) AS raw_events,
       CAST(coalesce(keys.staged_events, 0) AS BIGINT) AS staged_events,
       CAST(coalesce(keys.impacted_days, 0) AS BIGINT) AS impacted_days,
       CAST(coalesce(props.raw_properties, 0) AS BIGINT) AS raw_properties,
       CAST(coalesce(prop_keys.property_keys, 0) AS BIGINT) AS property_keys,
       CAST(coalesce(prop_keys.items_recategorized, 0) AS BIGINT) AS items_recategorized,
       CAST(coalesce(tree.tree_rows, 0) AS BIGINT) AS tree_rows
FROM batches b
LEFT JOIN ev USING (ingestion_date)
LEFT JOIN keys USING (ingestion_date)
LEFT JOIN props USING (ingestion_date)
LEFT JOIN prop_keys USING (ingestion_date)
LEFT JOIN tree USING (ingestion_date)
