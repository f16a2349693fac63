SELECT
    s.*,
    row_number() OVER (ORDER BY total_spend DESC, s.customer_id NULLS LAST) AS spend_rank,
    coalesce(f.churned, true) AS churned
FROM (
    SELECT customer_id, name, region, coalesce(sum(amount), 0) AS total_spend, count(*) AS order_rows
    FROM enriched_sales
    GROUP BY ALL
) s
LEFT JOIN flags f ON s.customer_id IS NOT DISTINCT FROM f.customer_id
