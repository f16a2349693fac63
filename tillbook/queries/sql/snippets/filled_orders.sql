(
    WITH kept AS (
        SELECT * FROM {typed_orders $1} WHERE order_id IS NOT NULL OR customer_id IS NOT NULL
    ),
    first_fill AS (
        SELECT *, amount AS stated, coalesce(amount, product_median) AS filled_once
        FROM kept
        LEFT JOIN (SELECT product, {median amount} AS product_median FROM kept GROUP BY product)
            USING (product)
    )
    SELECT * REPLACE (coalesce(filled_once, (SELECT {median filled_once} FROM first_fill)) AS amount)
    FROM first_fill
)
