SELECT
    customer_id, name, email, region, signup_date, is_valid_email, row_order,
    (SELECT count(*) FROM customer_versions v WHERE v.customer_id IS NOT DISTINCT FROM c.customer_id)
        AS versions
FROM cleaned_customers c
