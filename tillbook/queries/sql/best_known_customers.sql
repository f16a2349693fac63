SELECT
    customer_id,
    best_name AS name,
    coalesce(best_email, latest.email) AS email,
    coalesce(best_region, 'Unknown') AS region,
    first_signup_date,
    versions,
    concat_ws(
        ',',
        CASE WHEN latest.name IS NULL AND best_name IS NOT NULL THEN 'name' END,
        CASE WHEN NOT latest.is_valid_email AND best_email IS NOT NULL THEN 'email' END,
        CASE WHEN latest.region = 'Unknown' AND best_region IS NOT NULL THEN 'region' END
    ) AS recovered
FROM reread_customers latest
JOIN (
    SELECT
        customer_id,
        first(name ORDER BY age) FILTER ({value name} IS NOT NULL) AS best_name,
        first(email ORDER BY age) FILTER (is_valid_email) AS best_email,
        first(region ORDER BY age) FILTER ({value region} <> 'Unknown') AS best_region,
        min(signup_date) AS first_signup_date,
        count(*) AS versions
    FROM (
        SELECT *, row_number() OVER (ORDER BY signup_date DESC NULLS LAST, row_order DESC) AS age
        FROM customer_versions
    )
    GROUP BY customer_id
) USING (customer_id)
