SELECT
    lost.row_order,
    lost.customer_id,
    kept.row_order AS kept_row_order,
    CASE
        WHEN lost.signup_date IS NOT DISTINCT FROM kept.signup_date THEN 'tie'
        WHEN lost.signup_date IS NULL THEN 'undated'
        ELSE 'older'
    END AS reason,
    lost.name IS NOT DISTINCT FROM kept.name
        AND lost.email IS NOT DISTINCT FROM kept.email
        AND lost.region = kept.region AS same_values,
    kept.region = 'Unknown' AND lost.region <> 'Unknown' AS lost_region,
    lost.is_valid_email AND NOT kept.is_valid_email AS lost_valid_email
FROM customer_versions lost
JOIN cleaned_customers kept ON lost.customer_id IS NOT DISTINCT FROM kept.customer_id
WHERE lost.row_order <> kept.row_order
