SELECT
    customer_id, name, email, region, signup_date, is_valid_email,
    CASE
        WHEN count(*) FILTER (NOT is_update) OVER same_id = 0 THEN 'inserted'
        WHEN is_update THEN 'updated'
        WHEN count(*) FILTER (is_update) OVER same_id > 0 THEN 'stale'
        ELSE 'untouched'
    END AS action
FROM both_exports
WINDOW same_id AS (PARTITION BY customer_id)
QUALIFY row_number() OVER (
    PARTITION BY customer_id ORDER BY signup_date DESC NULLS LAST, is_update DESC, row_order DESC
) = 1
