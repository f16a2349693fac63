SELECT
    order_id, customer_id, status, amount::DOUBLE AS amount, received_at, order_date, likely_date,
    order_date > received_at::DATE AS is_certain
FROM (
    SELECT *, try_strptime(strftime(order_date, '%Y-%d-%m'), '%Y-%m-%d')::DATE AS likely_date
    FROM typed_raw_orders
    WHERE order_id IS NOT NULL OR customer_id IS NOT NULL
)
WHERE received_at::DATE - likely_date IN (0, 1) AND received_at::DATE - order_date NOT IN (0, 1)
