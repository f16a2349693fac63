WITH exported_customers AS (
    SELECT count(*) - count({value COLUMNS(* EXCLUDE (row_order))}) FROM raw_customers
),
exported_orders AS (
    SELECT count(*) - count({value COLUMNS(* EXCLUDE (received_at))}) FROM raw_orders
),
kept_customers AS (
    SELECT count(*) - count(COLUMNS(* EXCLUDE (row_order, date_text))) FROM cleaned_customers
),
kept_orders AS (
    SELECT count(*) - count(COLUMNS([
        'order_id', 'customer_id', 'product', 'amount', 'order_date', 'status', 'order_year_month'
    ]))
    FROM cleaned_orders
)
SELECT * FROM (
    SELECT 'customers', 'rows_before', '', count(*) FROM raw_customers
    UNION ALL SELECT 'customers', 'rows_after', '', count(*) FROM cleaned_customers
    UNION ALL SELECT 'customers', 'unparsable_dates', '', count(*) - count(signup_date)
        FROM customer_versions
    UNION ALL SELECT 'customers', 'duplicates_removed', '', count(*)
        FROM raw_customers ANTI JOIN cleaned_customers USING (row_order)
    UNION ALL SELECT 'orders', 'rows_before', '', count(*) FROM raw_orders
    UNION ALL SELECT 'orders', 'rows_after', '', count(*) FROM cleaned_orders
    UNION ALL SELECT 'orders', 'unparsable_dates', '', count(*) - count(order_date)
        FROM cleaned_orders
    UNION ALL SELECT 'orders', 'dropped_unrecoverable', '', count(*)
        FROM typed_raw_orders WHERE order_id IS NULL AND customer_id IS NULL
    UNION ALL SELECT 'customers', 'nulls_before', * FROM (UNPIVOT exported_customers ON COLUMNS(*))
    UNION ALL SELECT 'customers', 'nulls_after', * FROM (UNPIVOT kept_customers ON COLUMNS(*))
    UNION ALL SELECT 'orders', 'nulls_before', * FROM (UNPIVOT exported_orders ON COLUMNS(*))
    UNION ALL SELECT 'orders', 'nulls_after', * FROM (UNPIVOT kept_orders ON COLUMNS(*))
) counts (dataset, metric, column_name, value)
