SELECT
    spelling, status, recognised, count(*) AS order_rows,
    coalesce(sum(stated), 0)::DOUBLE AS stated_total
FROM cleaned_orders
GROUP BY ALL
