WITH delivered AS (
    SELECT
        file_id, record_no, {field customer_id}, {field name}, {field email}, {field region},
        {field signup_date}
    FROM file_records
    WHERE dataset = 'customers'
)
SELECT *, row_number() OVER (ORDER BY file_id, record_no) AS position
FROM (
    SELECT customer_id, name, email, region, signup_date, is_valid_email, file_id, record_no
    FROM {typed_customers delivered}
    QUALIFY row_number() OVER (
        PARTITION BY customer_id ORDER BY signup_date DESC NULLS LAST, file_id DESC, record_no DESC
    ) = 1
)
