SELECT CAST(max(date_key) AS TIMESTAMP) AS time, CAST(sum(add_to_cart) AS BIGINT) AS value
FROM labelled
WHERE date_key BETWEEN DATE '2015-05-01' AND DATE '2015-10-01'
