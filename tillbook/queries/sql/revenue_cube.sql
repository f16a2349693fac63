SELECT
    order_year_month, region, category,
    coalesce(sum(amount), 0)::DOUBLE AS total_revenue,
    count(order_id) AS number_of_orders,
    count(DISTINCT customer_id) AS buyers
FROM (SELECT * REPLACE (coalesce(order_year_month, 'undated') AS order_year_month) FROM enriched_sales)
GROUP BY CUBE (order_year_month, region, category)
