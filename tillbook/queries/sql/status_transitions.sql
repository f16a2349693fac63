WITH events AS (
    SELECT order_id, change_no, status, received_at FROM typed_changes
    UNION ALL
    SELECT order_id, NULL, status, received_at FROM typed_raw_orders
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY received_at DESC, status) = 1
)
SELECT
    from_status,
    status AS to_status,
    count(*) AS moves,
    count(DISTINCT order_id) AS distinct_orders,
    avg(epoch_us(received_at) - epoch_us(since)) / 86400e6 AS mean_days
FROM (
    SELECT
        *,
        lag(status, 1, 'none') OVER in_order AS from_status,
        lag(received_at) OVER in_order AS since
    FROM events
    WINDOW in_order AS (PARTITION BY order_id ORDER BY change_no NULLS FIRST)
)
WHERE change_no IS NOT NULL
GROUP BY ALL
