-- standalone
-- Ten best-selling viewed items when every raw row is one batch,
-- over all dates and labels. Staged tables and marts of that batch, as DuckDB CTEs over the raw
-- tables visitor_events, item_properties and category_tree.
WITH RECURSIVE
raw_keyed AS (
    SELECT *,
           coalesce(transactionid, '') AS txn_key,
           row_number() OVER (
               PARTITION BY ingestion_date, "timestamp", visitorid, itemid, coalesce(transactionid, '')
               ORDER BY lower(event) ASC NULLS LAST, transactionid ASC NULLS LAST
           ) AS rn
    FROM (SELECT * REPLACE (DATE '1970-01-01' AS ingestion_date) FROM visitor_events)
),
stg_events AS (
    SELECT md5(concat_ws('::', CAST("timestamp" AS VARCHAR), visitorid, CAST(itemid AS VARCHAR), txn_key)) AS event_id,
           visitorid AS visitor_id,
           lower(event) AS event_type,
           itemid AS item_id,
           transactionid AS transaction_id,
           make_timestamp(("timestamp" // 1000) * 1000000) AS event_ts,
           CAST(make_timestamp(("timestamp" // 1000) * 1000000) AS DATE) AS event_date,
           ingestion_date
    FROM raw_keyed
    WHERE rn = 1
),
property_ranked AS (
    SELECT *,
           row_number() OVER (
               PARTITION BY itemid, property
               ORDER BY ingestion_date DESC, ("timestamp" IS NULL) DESC, "timestamp" DESC, value DESC NULLS LAST
           ) AS rn
    FROM (SELECT * REPLACE (DATE '1970-01-01' AS ingestion_date) FROM item_properties)
),
stg_item_properties AS (
    SELECT itemid AS item_id,
           property,
           value,
           make_timestamp(("timestamp" // 1000) * 1000000) AS property_ts,
           "timestamp" AS source_timestamp,
           ingestion_date
    FROM property_ranked
    WHERE rn = 1
),
stg_category_tree AS (
    SELECT categoryid AS category_id, parentid AS parent_id, ingestion_date
    FROM (SELECT * REPLACE (DATE '1970-01-01' AS ingestion_date) FROM category_tree)
),
category_batch AS (
    SELECT itemid, ingestion_date, "timestamp", value,
           row_number() OVER (
               PARTITION BY itemid, ingestion_date
               ORDER BY ("timestamp" IS NULL) DESC, "timestamp" DESC, value DESC NULLS LAST
           ) AS rn
    FROM (SELECT * REPLACE (DATE '1970-01-01' AS ingestion_date) FROM item_properties)
    WHERE property = 'categoryid'
),
category_last AS (
    SELECT itemid, ingestion_date AS batch, "timestamp", value,
           row_number() OVER (PARTITION BY itemid ORDER BY ingestion_date DESC) AS rn_item
    FROM category_batch
    WHERE rn = 1
),
dim_item AS (
    SELECT c.itemid AS item_id,
           CASE WHEN c.value IS NULL OR c.value = '' THEN NULL ELSE CAST(c.value AS BIGINT) END AS category_id,
           t.parent_id AS parent_category_id,
           make_timestamp((c."timestamp" // 1000) * 1000000) AS updated_at
    FROM category_last c
    LEFT JOIN stg_category_tree t
      ON t.category_id = CASE WHEN c.value IS NULL OR c.value = '' THEN NULL ELSE CAST(c.value AS BIGINT) END
     AND t.ingestion_date <= c.batch
    WHERE c.rn_item = 1
),
dim_date AS (
    SELECT DISTINCT event_date AS date_key,
           CAST(year(event_date) AS SMALLINT) AS year,
           CAST(quarter(event_date) AS SMALLINT) AS quarter,
           CAST(month(event_date) AS SMALLINT) AS month,
           strftime(event_date, '%b') AS month_name,
           CAST(week(event_date) AS SMALLINT) AS week_of_year,
           CAST(day(event_date) AS SMALLINT) AS day_of_month,
           strftime(event_date, '%a') AS day_name
    FROM stg_events
    WHERE event_date IS NOT NULL
),
fact_daily_events AS (
    SELECT event_date AS date_key,
           event_type,
           CAST(count(*) AS BIGINT) AS total_events,
           CAST(count(DISTINCT visitor_id) AS BIGINT) AS unique_visitors,
           CAST(count(DISTINCT item_id) AS BIGINT) AS unique_items
    FROM stg_events
    WHERE event_date IS NOT NULL
    GROUP BY 1, 2
),
fact_item_daily AS (
    SELECT event_date AS date_key,
           item_id,
           CAST(count_if(event_type = 'view') AS BIGINT) AS views,
           CAST(count_if(event_type = 'addtocart') AS BIGINT) AS add_to_cart,
           CAST(count_if(event_type = 'transaction') AS BIGINT) AS transactions
    FROM stg_events
    WHERE event_date IS NOT NULL
    GROUP BY 1, 2
),
labelled AS (
    SELECT f.*, coalesce(CAST(d.parent_category_id AS VARCHAR), 'UNCATEGORIZED') AS label
    FROM fact_item_daily f
    LEFT JOIN dim_item d USING (item_id)
),
item_perf AS (
    SELECT item_id,
           any_value(label) AS parent_category,
           CAST(sum(views) AS BIGINT) AS views,
           CAST(sum(add_to_cart) AS BIGINT) AS add_to_cart,
           CAST(sum(transactions) AS BIGINT) AS transactions,
           CAST(count(*) AS BIGINT) AS active_days,
           max(date_key) AS last_day
    FROM labelled
    GROUP BY item_id
)
SELECT CAST(last_day AS TIMESTAMP) AS time, item_id, parent_category, views, add_to_cart, transactions,
       CAST(transactions AS DOUBLE) / CAST(views AS DOUBLE) AS conversion_rate
FROM item_perf
WHERE views > 0
ORDER BY transactions DESC, item_id
LIMIT 10
