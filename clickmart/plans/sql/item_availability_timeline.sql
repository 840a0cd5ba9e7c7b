, changes AS (
    SELECT itemid AS item_id, "timestamp" AS ts,
           (array_agg(value ORDER BY value DESC NULLS LAST))[1] AS value
    FROM item_properties
    WHERE property = 'available' AND itemid IS NOT NULL AND "timestamp" IS NOT NULL
    GROUP BY 1, 2
),
timed AS (SELECT *, epoch_ms(date_key::TIMESTAMP) + 86399999 AS day_end FROM fact_item_daily)
SELECT date_key, f.item_id, CASE value WHEN '1' THEN 1 WHEN '0' THEN 0 END AS available,
       views, add_to_cart, transactions, CASE WHEN value = '0' THEN views ELSE 0 END AS unavailable_views
FROM timed f ASOF LEFT JOIN changes c ON f.item_id = c.item_id AND f.day_end >= c.ts
