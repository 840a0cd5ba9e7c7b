SELECT CAST(last_day AS TIMESTAMP) AS time, item_id, parent_category, views, add_to_cart, transactions,
       CAST(transactions AS DOUBLE) / CAST(views AS DOUBLE) AS conversion_rate
FROM item_perf
WHERE views > 0
ORDER BY transactions DESC, item_id
LIMIT 10
