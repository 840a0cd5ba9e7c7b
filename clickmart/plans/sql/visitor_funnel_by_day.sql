, viewed AS (
    SELECT event_date, visitor_id, min(event_ts) AS ts FROM stg_events WHERE event_type = 'view' GROUP BY 1, 2
),
carted AS (
    SELECT e.event_date, e.visitor_id, min(e.event_ts) AS ts
    FROM stg_events e JOIN viewed v ON v.event_date = e.event_date AND v.visitor_id = e.visitor_id
    WHERE e.event_type = 'addtocart' AND e.event_ts >= v.ts GROUP BY 1, 2
),
bought AS (
    SELECT DISTINCT e.event_date, e.visitor_id
    FROM stg_events e JOIN carted c ON c.event_date = e.event_date AND c.visitor_id = e.visitor_id
    WHERE e.event_type = 'transaction' AND e.event_ts >= c.ts
)
SELECT event_date AS date_key,
       count_if(event_type = 'view')::BIGINT AS views,
       count_if(event_type = 'addtocart')::BIGINT AS add_to_cart,
       count_if(event_type = 'transaction')::BIGINT AS transactions,
       (SELECT count(visitor_id) FROM viewed v WHERE v.event_date = e.event_date) AS viewed,
       (SELECT count(*) FROM carted v WHERE v.event_date = e.event_date) AS carted,
       (SELECT count(*) FROM bought v WHERE v.event_date = e.event_date) AS bought
FROM stg_events e
WHERE event_date IS NOT NULL
GROUP BY event_date
