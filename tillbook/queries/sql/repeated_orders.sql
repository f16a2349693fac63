SELECT
    order_id,
    count(*) AS copies,
    count(DISTINCT (customer_id, product, amount, order_date, status)) AS variants,
    min(received_at) AS first_received_at,
    max(received_at) AS last_received_at,
    count(*) FILTER (status = 'completed') AS completed_copies,
    coalesce(
        sum(amount) FILTER (status = 'completed') - max(amount) FILTER (status = 'completed'), 0
    )::DOUBLE AS excess_revenue
FROM cleaned_orders
WHERE order_id IS NOT NULL
GROUP BY order_id
HAVING count(*) > 1
