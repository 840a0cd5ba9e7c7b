SELECT DISTINCT coalesce(CAST(parent_category_id AS VARCHAR), 'UNCATEGORIZED') AS parent_category FROM dim_item ORDER BY parent_category
