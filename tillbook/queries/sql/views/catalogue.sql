SELECT
    {value product_id} AS product_id,
    {value product_name} AS product_name,
    {value category} AS category,
    {number unit_price} AS unit_price
FROM raw_products
