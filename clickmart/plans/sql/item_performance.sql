SELECT item_id, parent_category, views, add_to_cart, transactions, active_days, last_day,
       CASE WHEN views = 0 THEN NULL ELSE CAST(transactions AS DOUBLE) / CAST(views AS DOUBLE) END AS conversion_rate
FROM item_perf
