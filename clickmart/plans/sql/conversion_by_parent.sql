SELECT label AS parent_category,
       CAST(sum(views) AS BIGINT) AS views, CAST(sum(add_to_cart) AS BIGINT) AS add_to_cart,
       CAST(sum(transactions) AS BIGINT) AS transactions,
       CASE WHEN sum(views) = 0 THEN 0.0 ELSE CAST(sum(transactions) AS DOUBLE) / CAST(sum(views) AS DOUBLE) END AS conversion_rate
FROM labelled
WHERE date_key BETWEEN DATE '2015-05-01' AND DATE '2015-10-01'
GROUP BY label
