SELECT * FROM stg_item_properties
