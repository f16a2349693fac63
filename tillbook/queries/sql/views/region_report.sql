SELECT
    region,
    coalesce(residents, 0) AS number_of_customers,
    coalesce(numbered, 0) AS number_of_orders,
    coalesce(revenue, 0) AS total_revenue,
    coalesce(revenue / nullif(residents, 0), 0) AS average_revenue_per_customer,
    row_number() OVER (ORDER BY region) AS position
FROM (SELECT region, count(customer_id) AS residents FROM reread_customers GROUP BY region)
FULL JOIN (SELECT region, count(order_id) AS numbered FROM enriched GROUP BY region) USING (region)
FULL JOIN (SELECT region, sum(amount) AS revenue FROM enriched_sales GROUP BY region) USING (region)
