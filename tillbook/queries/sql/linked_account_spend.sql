SELECT
    group_id,
    group_size,
    first(customer_id ORDER BY signup_date DESC NULLS LAST, row_order DESC) AS main_customer_id,
    coalesce(sum(spend), 0)::DOUBLE AS total_spend,
    max(last_completed_order_date) AS last_completed_order_date,
    bool_and(churned) AS churned,
    if(bool_and(churned), 0, count(*) FILTER (churned)) AS falsely_churned
FROM account_groups
JOIN cleaned_customers USING (customer_id)
JOIN flags USING (customer_id)
LEFT JOIN (
    SELECT customer_id, sum(amount) AS spend FROM cleaned_orders
    WHERE status = 'completed'
    GROUP BY customer_id
) USING (customer_id)
GROUP BY group_id, group_size
