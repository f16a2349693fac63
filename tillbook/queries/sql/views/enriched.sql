SELECT
    o.order_id, o.customer_id, {value o.product} AS product, o.amount, o.order_date, o.status,
    o.order_year_month, c.name, c.email, coalesce(c.region, 'Unknown') AS region, c.signup_date,
    c.is_valid_email, p.*, o.stated
FROM cleaned_orders o
LEFT JOIN reread_customers c ON o.customer_id IS NOT DISTINCT FROM c.customer_id
LEFT JOIN catalogue p ON {value o.product} IS NOT DISTINCT FROM p.product_name
