(
    SELECT order_year_month, coalesce(sum(amount), 0) AS revenue
    FROM $1 LEFT JOIN catalogue ON {value product} IS NOT DISTINCT FROM product_name
    WHERE status = 'completed' AND order_year_month IS NOT NULL
    GROUP BY ALL
)
