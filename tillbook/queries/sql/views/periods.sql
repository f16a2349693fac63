SELECT
    customer_id,
    signup_date AS valid_from,
    lead(signup_date) OVER in_order AS valid_to,
    row_number() OVER in_order AS version_no,
    name, email, region
FROM (
    SELECT * FROM both_exports
    WHERE customer_id IS NOT NULL AND signup_date IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY customer_id, signup_date ORDER BY is_update DESC, row_order DESC
    ) = 1
)
WINDOW in_order AS (PARTITION BY customer_id ORDER BY signup_date)
