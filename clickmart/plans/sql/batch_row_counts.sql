SELECT 'visitor_events' AS table_name, ingestion_date, CAST(count(*) AS BIGINT) AS row_count FROM visitor_events GROUP BY 2
UNION ALL
SELECT 'item_properties', ingestion_date, CAST(count(*) AS BIGINT) FROM item_properties GROUP BY 2
UNION ALL
SELECT 'category_tree', ingestion_date, CAST(count(*) AS BIGINT) FROM category_tree GROUP BY 2
