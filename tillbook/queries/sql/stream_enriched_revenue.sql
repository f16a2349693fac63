SELECT
    date_trunc('week', order_date)::DATE AS week_start,
    region,
    category,
    count(*) AS order_rows,
    count(*) - count(stated) AS unstated_rows,
    coalesce(sum(stated), 0)::DOUBLE AS stated_revenue
FROM enriched_sales
WHERE order_date IS NOT NULL
GROUP BY 1, 2, 3
