SELECT
    signup_month, months_since, cohort_size, buyers,
    buyers / cohort_size AS retention,
    revenue::DOUBLE AS revenue,
    sum(revenue) OVER (PARTITION BY signup_month ORDER BY months_since) / cohort_size
        AS revenue_per_member
FROM (
    SELECT
        signup_month,
        date_diff('month', signup_date, order_date) AS months_since,
        cohort_size,
        count(DISTINCT customer_id) AS buyers,
        coalesce(sum(amount), 0) AS revenue
    FROM (
        SELECT
            customer_id, signup_date, strftime(signup_date, '%Y-%m') AS signup_month,
            count(customer_id) OVER (PARTITION BY signup_month) AS cohort_size
        FROM cleaned_customers
    )
    JOIN purchases USING (customer_id)
    GROUP BY ALL
)
WHERE months_since >= 0
