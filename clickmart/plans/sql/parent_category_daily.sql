SELECT date_key, label AS parent_category,
       CAST(sum(views) AS BIGINT) AS views, CAST(sum(add_to_cart) AS BIGINT) AS add_to_cart,
       CAST(sum(transactions) AS BIGINT) AS transactions, CAST(count(DISTINCT item_id) AS BIGINT) AS items
FROM labelled
WHERE date_key BETWEEN DATE '2015-05-01' AND DATE '2015-10-01'
GROUP BY 1, 2
