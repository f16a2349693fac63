SELECT
    * REPLACE (revenue::DOUBLE AS revenue),
    (sum(revenue) OVER so_far)::DOUBLE AS revenue_so_far,
    sum(order_rows) OVER so_far / sum(order_rows) OVER (PARTITION BY order_year_month)
        AS share_so_far
FROM (
    SELECT
        order_year_month,
        date_diff('month', order_date, received_at::DATE) AS months_late,
        count(*) AS order_rows,
        coalesce(sum(amount), 0) AS revenue
    FROM purchases
    GROUP BY ALL
)
WINDOW so_far AS (PARTITION BY order_year_month ORDER BY months_late)
