WITH items AS (
    SELECT *, count(*) OVER (PARTITION BY product) AS holding
    FROM (
        SELECT DISTINCT customer_id, order_date, product
        FROM purchases JOIN catalogue ON product = product_name
        WHERE customer_id IS NOT NULL
    )
)
SELECT
    a.product AS product_a,
    b.product AS product_b,
    count(*) AS baskets,
    a.holding AS baskets_a,
    b.holding AS baskets_b,
    count(*) / a.holding AS confidence,
    count(*) * (SELECT count(DISTINCT (customer_id, order_date)) FROM items)
        / (a.holding * b.holding) AS lift
FROM items a JOIN items b USING (customer_id, order_date)
WHERE a.product < b.product
GROUP BY a.product, b.product, a.holding, b.holding
HAVING count(*) >= 2
