(
    SELECT *, strftime(order_date, '%Y-%m') AS order_year_month
    FROM (
        SELECT
            * REPLACE (
                {value order_id} AS order_id,
                {value customer_id} AS customer_id,
                {strip {value product}} AS product,
                {number amount} AS amount,
                {order_date date_text} AS order_date,
                CASE
                    WHEN spelling IN ('complete', 'completed', 'done') THEN 'completed'
                    WHEN spelling IN ('cancelled', 'canceled') THEN 'cancelled'
                    WHEN spelling IN ('refund', 'refunded') THEN 'refunded'
                    ELSE 'pending'
                END AS status
            ),
            spelling IN (
                'complete', 'completed', 'done', 'cancelled', 'canceled', 'refund', 'refunded',
                'pending', 'in progress', 'processing', 'on hold'
            ) AS recognised
        FROM (
            SELECT
                *,
                {strip {value order_date}} AS date_text,
                coalesce(lower({strip {value status}}), '') AS spelling
            FROM $1
        )
    )
)
