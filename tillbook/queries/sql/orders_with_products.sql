SELECT
    order_id, customer_id, product, amount::DOUBLE AS amount, order_date, status, order_year_month,
    product_id, product_name, category, unit_price::DOUBLE AS unit_price
FROM enriched
