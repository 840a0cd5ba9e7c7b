SELECT CAST(count(*) AS BIGINT) AS items,
       CAST(count_if(cls = 'no_category_row') AS BIGINT) AS no_category_row,
       CAST(count_if(cls = 'empty_category') AS BIGINT) AS empty_category,
       CAST(count_if(cls = 'unknown_category') AS BIGINT) AS unknown_category,
       CAST(count_if(cls = 'root_category') AS BIGINT) AS root_category,
       CAST(count_if(cls = 'with_parent') AS BIGINT) AS with_parent
FROM (
    SELECT CASE WHEN d.item_id IS NULL THEN 'no_category_row'
                WHEN d.category_id IS NULL THEN 'empty_category'
                WHEN d.parent_category_id IS NOT NULL THEN 'with_parent'
                WHEN t.category_id IS NULL THEN 'unknown_category'
                ELSE 'root_category' END AS cls
    FROM (SELECT DISTINCT item_id FROM stg_events WHERE item_id IS NOT NULL) i
    LEFT JOIN dim_item d USING (item_id)
    LEFT JOIN stg_category_tree t ON t.category_id = d.category_id
)
