SELECT
    order_id, customer_id, product, stated::DOUBLE AS amount, order_date, status, order_year_month,
    received_at, stated IS NULL AS needs_fill
FROM cleaned_orders
