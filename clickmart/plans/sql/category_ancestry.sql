, walk AS (
    SELECT category_id, [category_id] AS up, parent_id AS cur, CAST(NULL AS VARCHAR) AS status
    FROM stg_category_tree
    UNION ALL
    SELECT w.category_id,
           CASE WHEN s.status IS NULL THEN list_append(w.up, w.cur) ELSE w.up END,
           CASE WHEN s.status IS NULL THEN t.parent_id ELSE NULL END,
           s.status
    FROM walk w
    LEFT JOIN stg_category_tree t ON t.category_id = w.cur
    CROSS JOIN LATERAL (SELECT CASE WHEN w.cur IS NULL THEN 'ok'
                                    WHEN t.category_id IS NULL THEN 'broken'
                                    WHEN list_contains(w.up, w.cur) THEN 'cycle' END AS status) s
    WHERE w.status IS NULL
)
SELECT category_id,
       CASE WHEN status = 'ok' THEN up[-1] END AS root_id,
       CASE WHEN status = 'ok' THEN CAST(len(up) - 1 AS INTEGER) END AS depth,
       CASE WHEN status = 'ok' THEN list_reverse(up) ELSE up END AS path,
       status
FROM walk
WHERE status IS NOT NULL
