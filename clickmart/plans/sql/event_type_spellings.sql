SELECT event, lower(event) AS normalized,
       coalesce(lower(event) IN ('view', 'addtocart', 'transaction'), false) AS known,
       CAST(count(*) AS BIGINT) AS raw_rows
FROM visitor_events
GROUP BY event
