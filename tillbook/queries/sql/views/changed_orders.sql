WITH latest AS (
    SELECT * FROM order_updates
    WHERE {value order_id} IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY change_no DESC) = 1
)
SELECT *, NULL::BIGINT AS change_no, 'untouched' AS action
FROM raw_orders ANTI JOIN latest USING (order_id)
UNION ALL BY NAME
SELECT *, if(order_id IN (SELECT order_id FROM raw_orders), 'updated', 'inserted') AS action
FROM latest
