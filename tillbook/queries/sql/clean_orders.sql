SELECT
    order_id, customer_id, product, amount::DOUBLE AS amount, order_date, status, order_year_month,
    received_at
FROM cleaned_orders
