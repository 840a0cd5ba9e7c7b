SELECT CAST(date_key AS TIMESTAMP) AS time,
       CASE WHEN sum(views) = 0 THEN 0.0 ELSE CAST(sum(transactions) AS DOUBLE) / CAST(sum(views) AS DOUBLE) * 100 END AS value
FROM labelled
WHERE date_key BETWEEN DATE '2015-05-01' AND DATE '2015-10-01' AND contains(label, 'UNCATEGORIZED')
GROUP BY date_key
ORDER BY time
