SELECT
    received_at::DATE - back::INTEGER AS window_start,
    count(*) AS rows_received,
    count(*) FILTER (lost) AS unrecoverable,
    count(*) FILTER (NOT lost AND order_date IS NULL) AS unparsable_dates,
    count(*) FILTER (NOT lost AND amount IS NULL) AS unstated_amounts,
    count(*) FILTER (NOT lost AND NOT recognised) AS unknown_statuses,
    count(*) FILTER (lost OR order_date IS NULL OR amount IS NULL OR NOT recognised) / count(*)
        AS faulty_share
FROM (
    SELECT *, order_id IS NULL AND customer_id IS NULL AS lost, unnest(range(7)) AS back
    FROM typed_raw_orders
)
GROUP BY 1
