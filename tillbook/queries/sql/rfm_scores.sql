SELECT
    * REPLACE (spend::DOUBLE AS spend),
    1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER () AS recency_score,
    1 + 5 * (rank() OVER (ORDER BY order_rows) - 1) // count(*) OVER () AS frequency_score,
    1 + 5 * (rank() OVER (ORDER BY spend) - 1) // count(*) OVER () AS spend_score
FROM (
    SELECT
        customer_id,
        (SELECT max(order_date) FROM cleaned_orders) - max(order_date) AS recency_days,
        count(*) AS order_rows,
        coalesce(sum(amount), 0) AS spend
    FROM purchases
    WHERE customer_id IS NOT NULL
    GROUP BY customer_id
)
