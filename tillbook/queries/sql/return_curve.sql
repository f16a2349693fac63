WITH waits AS (
    SELECT
        coalesce(region, 'Unknown') AS region,
        lead(order_date) OVER (PARTITION BY customer_id ORDER BY order_date) AS next_date,
        (coalesce(next_date, (SELECT max(order_date) FROM cleaned_orders)) - order_date) AS days
    FROM (SELECT DISTINCT customer_id, order_date FROM purchases WHERE customer_id IS NOT NULL)
    LEFT JOIN reread_customers USING (customer_id)
),
lengths AS (
    SELECT region, days, count(*) AS ended, count(next_date) AS returned FROM waits GROUP BY ALL
),
steps AS (
    SELECT one.region, one.days, sum(longer.ended)::BIGINT AS waiting, one.returned
    FROM lengths one JOIN lengths longer ON one.region = longer.region AND longer.days >= one.days
    WHERE one.returned > 0
    GROUP BY ALL
)
SELECT
    *,
    1 - product(1 - returned / waiting) OVER (PARTITION BY region ORDER BY days) AS return_rate
FROM steps
