WITH calendar AS (
    SELECT start, least(last_day(start), today) AS as_of
    FROM (
        SELECT
            max(order_date) AS today,
            unnest(generate_series(date_trunc('month', min(order_date)), today, INTERVAL 1 MONTH))
                AS start
        FROM cleaned_orders
    )
),
known AS (
    SELECT customer_id, order_date, min(order_date) OVER (PARTITION BY customer_id) AS first_date
    FROM purchases SEMI JOIN cleaned_customers USING (customer_id)
),
active AS (
    SELECT DISTINCT start, customer_id, date_trunc('month', first_date) = start AS is_new
    FROM calendar JOIN known ON order_date BETWEEN as_of - 90 AND as_of
),
before AS (SELECT start + INTERVAL 1 MONTH AS start, customer_id, true AS was_active FROM active)
SELECT
    strftime(start, '%Y-%m') AS order_year_month,
    as_of,
    count(is_new) AS active_customers,
    count(*) FILTER (is_new AND was_active IS NULL) AS new_customers,
    count(*) FILTER (NOT is_new AND was_active IS NULL) AS won_back,
    count(*) FILTER (is_new IS NULL AND was_active) AS newly_churned
FROM calendar
LEFT JOIN (SELECT * FROM active FULL JOIN before USING (start, customer_id)) USING (start)
GROUP BY 1, 2
