SELECT
    customer_id,
    (
        SELECT coalesce(sum(stated), 0)::DOUBLE FROM cleaned_orders o
        WHERE status = 'completed' AND o.customer_id IS NOT DISTINCT FROM f.customer_id
    ) AS stated_spend,
    last_completed_order_date,
    churned
FROM flags f
