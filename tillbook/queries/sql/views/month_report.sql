SELECT
    order_year_month,
    revenue AS total_revenue,
    row_number() OVER (ORDER BY order_year_month) AS position
FROM {revenue_by_month cleaned_orders}
