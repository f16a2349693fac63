SELECT
    o.customer_id,
    CASE
        WHEN is_coming THEN 'not_yet_exported'
        WHEN count(c.customer_id) = 1 THEN 'mangled'
        WHEN count(c.customer_id) > 1 THEN 'ambiguous'
        ELSE 'unknown'
    END AS cause,
    CASE WHEN cause = 'mangled' THEN min(c.customer_id) END AS suggested_id,
    order_rows,
    completed_revenue
FROM (
    SELECT
        customer_id,
        customer_id IN (SELECT customer_id FROM customer_updates) AS is_coming,
        count(*) AS order_rows,
        coalesce(sum(amount) FILTER (status = 'completed'), 0)::DOUBLE AS completed_revenue
    FROM cleaned_orders ANTI JOIN cleaned_customers USING (customer_id)
    WHERE customer_id IS NOT NULL
    GROUP BY customer_id
) o
LEFT JOIN cleaned_customers c ON {plain_id o.customer_id} = {plain_id c.customer_id}
GROUP BY o.customer_id, is_coming, order_rows, completed_revenue
