SELECT * FROM fact_item_daily
