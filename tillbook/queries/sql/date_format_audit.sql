SELECT
    dataset,
    date_style,
    count(*) AS row_count,
    count(*) FILTER (
        date_style IN ('D/M/Y', 'M-D-Y') AND day(parsed) <= 12 AND day(parsed) <> month(parsed)
    ) AS ambiguous_rows,
    min(parsed) AS first_date,
    max(parsed) AS last_date
FROM (
    SELECT
        *,
        CASE
            WHEN date_text IS NULL THEN 'missing'
            WHEN parsed IS NULL THEN 'unparsable'
            WHEN regexp_matches(date_text, '^\d\d\d\d-') THEN 'Y-M-D'
            WHEN regexp_matches(date_text, '^\d\d\d\d/') THEN 'Y/M/D'
            WHEN contains(date_text, '/') THEN 'D/M/Y'
            ELSE 'M-D-Y'
        END AS date_style
    FROM (
        SELECT 'customers' AS dataset, date_text, signup_date AS parsed FROM customer_versions
        UNION ALL
        SELECT 'orders', date_text, order_date FROM typed_raw_orders
    )
)
GROUP BY dataset, date_style
