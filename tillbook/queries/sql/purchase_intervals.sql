SELECT
    customer_id,
    count(*) AS purchase_days,
    min(order_date) AS first_purchase,
    max(order_date) AS last_purchase,
    median(gap) AS median_gap,
    max(gap) AS longest_gap,
    count(*) FILTER (gap > 90) AS comebacks,
    min(order_date) - min(signup_date) AS days_to_first
FROM (
    SELECT *, order_date - lag(order_date) OVER (PARTITION BY customer_id ORDER BY order_date) AS gap
    FROM (SELECT DISTINCT customer_id, order_date FROM purchases WHERE customer_id IS NOT NULL)
)
LEFT JOIN cleaned_customers USING (customer_id)
GROUP BY customer_id
