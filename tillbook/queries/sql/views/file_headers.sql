SELECT *, list_sort([name FOR name IN required IF NOT list_contains(header, name)]) AS absent
FROM (
    SELECT
        f.file_id,
        dataset,
        fields AS header,
        min(f.file_id) OVER (PARTITION BY file_name, content) AS first_file_id,
        CASE dataset
            WHEN 'orders'
                THEN ['order_id', 'customer_id', 'product', 'amount', 'order_date', 'status']
            WHEN 'customers' THEN ['customer_id', 'name', 'email', 'region', 'signup_date']
            ELSE []
        END AS required
    FROM export_files f
    LEFT JOIN (SELECT * FROM file_lines WHERE record_no = 0) l ON f.file_id = l.file_id
)
