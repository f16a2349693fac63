SELECT
    * REPLACE (list_price::DOUBLE AS list_price, revenue::DOUBLE AS revenue),
    rank() OVER (PARTITION BY category ORDER BY revenue DESC) AS category_rank
FROM (
    SELECT
        product_name, category, list_price,
        count(product) AS order_rows,
        count(DISTINCT customer_id) AS buyers,
        coalesce(sum(amount), 0) AS revenue,
        max(order_date) AS last_sold,
        if(list_price > 0, avg(stated) / list_price, NULL) AS price_ratio
    FROM (
        SELECT
            product_name,
            coalesce(min(category), 'Unknown') AS category,
            min(unit_price) AS list_price
        FROM catalogue
        WHERE product_name IS NOT NULL
        GROUP BY product_name
    )
    LEFT JOIN (SELECT * FROM cleaned_orders WHERE status = 'completed') ON product = product_name
    GROUP BY product_name, category, list_price
)
