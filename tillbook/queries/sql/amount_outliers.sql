SELECT
    order_id, customer_id, product, status, stated::DOUBLE AS amount,
    product_median::DOUBLE AS product_median, (stated / product_median)::DOUBLE AS ratio,
    if(stated > product_median, 'high', 'low') AS direction
FROM cleaned_orders
WHERE product_median > 0 AND (stated > 20 * product_median OR 20 * stated < product_median)
