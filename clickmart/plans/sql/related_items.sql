, wanted AS (
  SELECT DISTINCT visitor_id, item_id FROM stg_events
  WHERE event_type IN ('addtocart', 'transaction') AND visitor_id IS NOT NULL AND item_id IS NOT NULL
), per_item AS (SELECT item_id, count(*) AS n FROM wanted GROUP BY item_id),
pairs AS (
  SELECT a.item_id AS item_a, b.item_id AS item_b, count(*) AS visitors_both
  FROM wanted a JOIN wanted b ON a.visitor_id = b.visitor_id AND a.item_id < b.item_id
  GROUP BY ALL
)
SELECT item_a, item_b, visitors_both, a.n AS visitors_a, b.n AS visitors_b,
  visitors_both::DOUBLE * (SELECT count(DISTINCT visitor_id) FROM wanted) / (a.n::DOUBLE * b.n) AS lift
FROM pairs JOIN per_item a ON a.item_id = item_a JOIN per_item b ON b.item_id = item_b
