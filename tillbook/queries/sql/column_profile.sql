WITH cells AS (
    SELECT 'raw_customers' AS table_name, column_name, text
    FROM raw_customers UNPIVOT INCLUDE NULLS (text FOR column_name IN (* EXCLUDE (row_order)))
    UNION ALL
    SELECT 'raw_orders', column_name, text
    FROM raw_orders UNPIVOT INCLUDE NULLS (text FOR column_name IN (* EXCLUDE (received_at)))
    UNION ALL
    SELECT 'raw_products', column_name, text
    FROM raw_products UNPIVOT INCLUDE NULLS (text FOR column_name IN (*))
),
text_columns (table_name, column_name) AS (
    SELECT 'raw_customers', unnest(['customer_id', 'name', 'email', 'region', 'signup_date'])
    UNION ALL
    SELECT
        'raw_orders', unnest(['order_id', 'customer_id', 'product', 'amount', 'order_date', 'status'])
    UNION ALL
    SELECT 'raw_products', unnest(['product_id', 'product_name', 'category', 'unit_price'])
)
SELECT
    table_name,
    column_name,
    count(present) AS row_count,
    count(present) - count(text) AS null_rows,
    count(text) - count(kept) AS marker_rows,
    count(*) FILTER ({strip kept} = '') AS blank_rows,
    count(*) FILTER ({strip kept} NOT IN ('', kept)) AS padded_rows,
    count(DISTINCT kept) AS distinct_values,
    max(length(kept)) AS max_length
FROM text_columns
LEFT JOIN (SELECT *, {value text} AS kept, true AS present FROM cells)
    USING (table_name, column_name)
GROUP BY ALL
