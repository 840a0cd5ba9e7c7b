SELECT CAST(last_day AS TIMESTAMP) AS time, CAST(item_id AS VARCHAR) AS metric,
       CAST(transactions AS DOUBLE) / CAST(views AS DOUBLE) AS value
FROM item_perf
WHERE views > 0
ORDER BY value, item_id
LIMIT 10
