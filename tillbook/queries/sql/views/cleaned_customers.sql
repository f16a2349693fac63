SELECT * FROM customer_versions
QUALIFY row_number() OVER (
    PARTITION BY customer_id ORDER BY signup_date DESC NULLS LAST, row_order DESC
) = 1
