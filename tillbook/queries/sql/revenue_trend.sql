WITH sold AS (
    SELECT category, date_trunc('month', order_date) AS start, sum(amount) AS revenue
    FROM enriched_sales
    WHERE order_date IS NOT NULL
    GROUP BY ALL
),
series AS (
    SELECT category, start, coalesce(revenue, 0) AS revenue
    FROM (SELECT DISTINCT category FROM sold)
    CROSS JOIN (
        SELECT unnest(generate_series(min(start), max(start), INTERVAL 1 MONTH)) AS start FROM sold
    )
    LEFT JOIN sold USING (category, start)
)
SELECT
    s.category,
    strftime(s.start, '%Y-%m') AS order_year_month,
    s.revenue::DOUBLE AS revenue,
    if(m.revenue > 0, (s.revenue - m.revenue) / m.revenue, NULL) AS month_growth,
    if(y.revenue > 0, (s.revenue - y.revenue) / y.revenue, NULL) AS year_growth,
    (sum(s.revenue) OVER (PARTITION BY s.category, year(s.start) ORDER BY s.start))::DOUBLE
        AS year_to_date
FROM series s
LEFT JOIN series m ON m.category = s.category AND m.start = s.start - INTERVAL 1 MONTH
LEFT JOIN series y ON y.category = s.category AND y.start = s.start - INTERVAL 12 MONTH
