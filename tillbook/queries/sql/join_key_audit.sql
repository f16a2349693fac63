SELECT
    key_name,
    key_value,
    matches,
    count(*) AS order_rows,
    coalesce(sum(amount) FILTER (status = 'completed'), 0)::DOUBLE AS completed_revenue,
    max(order_date) AS last_order_date
FROM (
    SELECT
        *, 'customer_id' AS key_name, customer_id AS key_value,
        (
            SELECT count(*) FROM cleaned_customers c
            WHERE c.customer_id IS NOT DISTINCT FROM o.customer_id
        ) AS matches
    FROM cleaned_orders o
    UNION ALL
    SELECT
        *, 'product', {value product},
        (SELECT count(*) FROM catalogue WHERE product_name IS NOT DISTINCT FROM {value product})
    FROM cleaned_orders
)
WHERE matches <> 1
GROUP BY ALL
