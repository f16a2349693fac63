WITH ranked AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY region, start ORDER BY spend DESC, customer_id NULLS LAST)
            AS position
    FROM (
        SELECT
            region, date_trunc('month', order_date) AS start, customer_id, name,
            coalesce(sum(amount), 0) AS spend
        FROM enriched_sales
        WHERE order_date IS NOT NULL
        GROUP BY ALL
    )
)
SELECT
    r.region, strftime(r.start, '%Y-%m') AS order_year_month, r.position, r.customer_id, r.name,
    r.spend::DOUBLE AS total_spend, earlier.position AS previous_position
FROM ranked r
LEFT JOIN ranked earlier
    ON earlier.customer_id IS NOT DISTINCT FROM r.customer_id
    AND earlier.start = r.start - INTERVAL 1 MONTH
WHERE r.position <= 10
