SELECT d.item_id, d.category_id, d.parent_category_id AS stored_parent, t.parent_id AS current_parent
FROM dim_item d
LEFT JOIN stg_category_tree t ON t.category_id = d.category_id
WHERE d.category_id IS NOT NULL AND d.parent_category_id IS DISTINCT FROM t.parent_id
