SELECT category_id, parent_id, ingestion_date FROM stg_category_tree
