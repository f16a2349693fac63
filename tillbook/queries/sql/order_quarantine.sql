SELECT
    unnest(untouched),
    concat_ws(
        ',',
        if(order_id IS NULL, 'order_id', NULL),
        if(customer_id IS NULL, 'customer_id', NULL),
        if({value product} IS NULL, 'product', NULL),
        if(amount IS NULL, 'amount', NULL),
        if(order_date IS NULL, 'order_date', NULL),
        if(recognised, NULL, 'status')
    ) AS faults,
    order_id IS NULL AND customer_id IS NULL AS dropped
FROM {typed_orders (SELECT *, r AS untouched FROM raw_orders r)}
WHERE faults <> ''
