SELECT
    coalesce(order_year_month, 'undated') AS stored_month,
    count(*) AS order_rows,
    count(DISTINCT order_id) AS distinct_orders,
    coalesce(sum(amount), 0)::DOUBLE AS total_amount,
    coalesce(sum(amount) FILTER (status = 'completed'), 0)::DOUBLE AS completed_revenue,
    min(order_date) AS first_date,
    max(order_date) AS last_date
FROM cleaned_orders
GROUP BY ALL
