SELECT parent_category, CAST(rank AS INTEGER) AS rank, item_id, views, transactions, conversion_rate
FROM (
    SELECT parent_category, item_id, views, transactions,
           CAST(transactions AS DOUBLE) / CAST(views AS DOUBLE) AS conversion_rate,
           row_number() OVER (PARTITION BY parent_category ORDER BY transactions DESC, item_id) AS rank
    FROM item_perf
    WHERE views > 0
)
WHERE rank <= 10
