SELECT
    region,
    count(*) AS customers,
    count(*) FILTER (churned) AS churned_customers,
    churned_customers / customers AS churn_rate,
    count(*) - count(bought) AS never_bought,
    count(*) FILTER (churned AND is_valid_email) AS reachable_churned,
    coalesce(sum(spend) FILTER (churned), 0)::DOUBLE AS churned_spend
FROM reread_customers
JOIN flags USING (customer_id)
LEFT JOIN (
    SELECT customer_id, sum(amount) AS spend, true AS bought
    FROM cleaned_orders
    WHERE status = 'completed'
    GROUP BY customer_id
) USING (customer_id)
GROUP BY region
