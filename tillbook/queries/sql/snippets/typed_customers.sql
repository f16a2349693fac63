(
    SELECT
        * REPLACE (
            {value customer_id} AS customer_id,
            {strip {value name}} AS name,
            lower({strip {value email}}) AS email,
            coalesce(nullif({strip {value region}}, ''), 'Unknown') AS region,
            {order_date regexp_replace(date_text, '^(\d\d\d\d)/(\d+)/', '\1-\2-')} AS signup_date
        ),
        coalesce(regexp_matches(email, '@[^@]*\.[^@]*$'), false) AS is_valid_email
    FROM (SELECT *, {strip {value signup_date}} AS date_text FROM $1)
)
