SELECT date_key, item_id, views, add_to_cart, transactions,
       CAST(transactions AS DOUBLE) / CAST(views AS DOUBLE) AS conversion_rate
FROM fact_item_daily
WHERE date_key BETWEEN DATE '2015-05-01' AND DATE '2015-10-01' AND views > 0
