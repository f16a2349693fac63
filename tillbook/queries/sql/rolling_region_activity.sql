WITH sold AS (SELECT * FROM enriched_sales WHERE order_date IS NOT NULL)
SELECT
    regions.region,
    report_date,
    coalesce(sum(amount) FILTER (order_date = report_date), 0)::DOUBLE AS revenue,
    coalesce(sum(amount) FILTER (order_date >= report_date - 27), 0)::DOUBLE AS revenue_28_days,
    count(DISTINCT customer_id) AS active_customers
FROM (SELECT DISTINCT region FROM sold) regions
CROSS JOIN (
    SELECT unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY))::DATE
    FROM sold
) calendar (report_date)
LEFT JOIN sold ON sold.region = regions.region AND order_date BETWEEN report_date - 90 AND report_date
GROUP BY 1, 2
