SELECT *, coalesce(last_completed_order_date < reference_date - 90, true) AS churned
FROM (
    SELECT
        c.customer_id,
        max(o.order_date) AS last_completed_order_date,
        (SELECT max(order_date) FROM cleaned_orders) AS reference_date
    FROM cleaned_customers c
    LEFT JOIN purchases o ON c.customer_id IS NOT DISTINCT FROM o.customer_id
    GROUP BY c.customer_id
)
