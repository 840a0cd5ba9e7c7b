SELECT * FROM (
    SELECT date_key AS time, 'unique_visitors' AS metric,
           CAST(sum(unique_visitors) FILTER (WHERE contains(event_type, 'addtocart')) AS BIGINT) AS value
    FROM fact_daily_events WHERE date_key BETWEEN DATE '2015-05-01' AND DATE '2015-10-01' GROUP BY date_key
    UNION ALL
    SELECT date_key, 'unique_items', CAST(count_if(views > 0) AS BIGINT)
    FROM fact_item_daily WHERE date_key BETWEEN DATE '2015-05-01' AND DATE '2015-10-01' GROUP BY date_key
)
ORDER BY time, metric
