SELECT *, row_number() OVER (ORDER BY total_revenue DESC, category) AS position
FROM (
    SELECT
        category,
        coalesce(sum(amount), 0) AS total_revenue,
        avg(amount) AS average_order_value,
        count(order_id) AS number_of_orders
    FROM enriched_sales
    GROUP BY category
)
