SELECT
    coalesce(order_year_month, 'undated') AS order_year_month,
    status,
    count(DISTINCT file_id) AS file_count,
    count(*) AS order_rows,
    coalesce(sum(amount), 0)::DOUBLE AS stated_total
FROM {typed_orders order_records}
WHERE (order_id IS NOT NULL OR customer_id IS NOT NULL)
    AND file_id IN (
        SELECT min(file_id) FROM export_files WHERE dataset = 'orders' GROUP BY file_name, content
    )
GROUP BY 1, 2
