SELECT
    count(*) AS order_rows,
    (SELECT count(*) FROM enriched) AS enriched_rows,
    count(*) - count(c.name) AS unmatched_customers,
    count(*) - count(c.row_order) AS orders_without_customer_row,
    (SELECT count(*) FROM enriched WHERE product_id IS NULL) AS unmatched_products
FROM cleaned_orders o
LEFT JOIN reread_customers c ON o.customer_id IS NOT DISTINCT FROM c.customer_id
