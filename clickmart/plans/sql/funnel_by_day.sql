SELECT * FROM (
    SELECT date_key AS time, 'views' AS metric, CAST(sum(views) AS BIGINT) AS value
    FROM labelled WHERE date_key BETWEEN DATE '2015-05-01' AND DATE '2015-10-01' AND contains(label, 'UNCATEGORIZED') GROUP BY date_key
    UNION ALL
    SELECT date_key, 'add_to_cart', CAST(sum(add_to_cart) AS BIGINT)
    FROM labelled WHERE date_key BETWEEN DATE '2015-05-01' AND DATE '2015-10-01' AND contains(label, 'UNCATEGORIZED') GROUP BY date_key
    UNION ALL
    SELECT date_key, 'transactions', CAST(sum(transactions) AS BIGINT)
    FROM labelled WHERE date_key BETWEEN DATE '2015-05-01' AND DATE '2015-10-01' AND contains(label, 'UNCATEGORIZED') GROUP BY date_key
)
ORDER BY time, metric
