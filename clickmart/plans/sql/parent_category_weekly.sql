SELECT year, week_of_year, label AS parent_category, sum(views)::BIGINT AS views,
       sum(add_to_cart)::BIGINT AS add_to_cart, sum(transactions)::BIGINT AS transactions,
       count(DISTINCT date_key) AS days
FROM labelled JOIN dim_date USING (date_key)
GROUP BY 1, 2, 3
