SELECT
    order_year_month,
    coalesce(sum(amount), 0)::DOUBLE AS total_revenue,
    coalesce(sum(stated), 0)::DOUBLE AS stated_revenue,
    count(*) - count(stated) AS unstated_rows
FROM enriched_sales
WHERE order_year_month IS NOT NULL
GROUP BY order_year_month
