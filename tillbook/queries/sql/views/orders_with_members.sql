SELECT
    order_id, o.customer_id, product, amount::DOUBLE AS amount, order_date, status, valid_from,
    coalesce(region, 'Unknown') AS region,
    coalesce(category, 'Unknown') AS category
FROM cleaned_orders o
LEFT JOIN periods valid
    ON o.customer_id = valid.customer_id
    AND coalesce(order_date, DATE '9999-12-31') >= if(version_no = 1, DATE '-infinity', valid_from)
    AND coalesce(order_date, DATE '9999-12-31') < coalesce(valid_to, DATE 'infinity')
LEFT JOIN (SELECT product_name, min(category) AS category FROM catalogue GROUP BY product_name)
    ON product = product_name
