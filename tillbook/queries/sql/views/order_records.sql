SELECT
    file_id, record_no, {field order_id}, {field customer_id}, {field product}, {field amount},
    {field order_date}, {field status}, len(fields) = len(header) AS well_formed
FROM file_records
WHERE dataset = 'orders'
