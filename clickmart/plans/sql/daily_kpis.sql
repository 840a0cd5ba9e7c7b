SELECT date_key,
       CAST(coalesce(sum(total_events) FILTER (WHERE event_type = 'view'), 0) AS BIGINT) AS views,
       CAST(coalesce(sum(total_events) FILTER (WHERE event_type = 'addtocart'), 0) AS BIGINT) AS add_to_cart,
       CAST(coalesce(sum(total_events) FILTER (WHERE event_type = 'transaction'), 0) AS BIGINT) AS transactions,
       CAST(coalesce(sum(unique_visitors) FILTER (WHERE event_type = 'view'), 0) AS BIGINT) AS view_visitors,
       CAST(sum(total_events) AS BIGINT) AS all_events,
       CASE WHEN coalesce(sum(total_events) FILTER (WHERE event_type = 'view'), 0) = 0 THEN 0.0
            ELSE CAST(coalesce(sum(total_events) FILTER (WHERE event_type = 'transaction'), 0) AS DOUBLE)
                 / CAST(sum(total_events) FILTER (WHERE event_type = 'view') AS DOUBLE) * 100 END AS conversion_pct
FROM fact_daily_events
WHERE date_key BETWEEN DATE '2015-05-01' AND DATE '2015-10-01'
GROUP BY date_key
ORDER BY date_key
