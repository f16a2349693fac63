SELECT order_id, customer_id, product, stated::DOUBLE AS amount, order_date, status
FROM cleaned_orders
QUALIFY order_id IS NULL
    OR row_number() OVER (PARTITION BY order_id, customer_id, product, stated, order_date, status) = 1
