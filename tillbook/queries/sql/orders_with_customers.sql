SELECT
    order_id, o.customer_id, product, amount::DOUBLE AS amount, order_date, status,
    order_year_month, name, email, coalesce(region, 'Unknown') AS region, signup_date,
    is_valid_email
FROM cleaned_orders o
LEFT JOIN reread_customers c ON o.customer_id IS NOT DISTINCT FROM c.customer_id
