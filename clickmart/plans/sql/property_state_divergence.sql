, newest AS (
    SELECT itemid, property, "timestamp", value, min(ingestion_date) AS newest_batch
    FROM (
        SELECT *, rank() OVER (
            PARTITION BY itemid, property
            ORDER BY ("timestamp" IS NULL) DESC, "timestamp" DESC, (value IS NULL), value DESC
        ) AS rk
        FROM item_properties
    )
    WHERE rk = 1
    GROUP BY 1, 2, 3, 4
)
SELECT s.item_id, s.property, s.value AS stored_value, s.source_timestamp AS stored_timestamp,
       s.ingestion_date AS stored_batch, n.value AS newest_value, n."timestamp" AS newest_timestamp,
       n.newest_batch
FROM stg_item_properties s
JOIN newest n ON n.itemid = s.item_id AND n.property = s.property
WHERE s.value IS DISTINCT FROM n.value OR s.source_timestamp IS DISTINCT FROM n."timestamp"
