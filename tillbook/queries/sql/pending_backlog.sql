WITH arrivals AS (
    SELECT order_id, change_no, status, amount, received_at FROM typed_changes
    UNION ALL
    SELECT order_id, NULL, status, amount, received_at FROM typed_raw_orders WHERE order_id IS NOT NULL
),
days AS (SELECT DISTINCT received_at::DATE AS report_date FROM arrivals),
states AS (
    SELECT
        report_date, order_id, amount,
        status = 'pending' AS is_pending,
        report_date - min(received_at::DATE) OVER (PARTITION BY report_date, order_id) AS age
    FROM days JOIN arrivals ON received_at::DATE <= report_date
    WHERE order_id IN (SELECT order_id FROM arrivals WHERE status = 'pending')
    QUALIFY row_number() OVER (
        PARTITION BY report_date, order_id
        ORDER BY change_no DESC NULLS LAST, received_at DESC, status, amount NULLS LAST
    ) = 1
)
SELECT
    report_date,
    count(*) FILTER (is_pending) AS pending_orders,
    coalesce(sum(amount) FILTER (is_pending), 0)::DOUBLE AS pending_amount,
    count(*) FILTER (is_pending AND NOT was_pending) AS entered,
    count(*) FILTER (was_pending AND NOT is_pending) AS resolved,
    avg(age) FILTER (is_pending) AS mean_age_days
FROM days
LEFT JOIN (
    SELECT *, lag(is_pending, 1, false) OVER (PARTITION BY order_id ORDER BY report_date) AS was_pending
    FROM states
) USING (report_date)
GROUP BY report_date
