SELECT
    if(contains(email, '@'), string_split(email, '@')[-1], NULL) AS email_domain,
    count(*) AS customers,
    count(*) FILTER (is_valid_email) AS valid_emails,
    count(DISTINCT nullif(email, '')) AS distinct_emails,
    count(*) FILTER (email <> '' AND holders > 1) AS sharing_customers
FROM (SELECT *, count(*) OVER (PARTITION BY email) AS holders FROM cleaned_customers)
GROUP BY 1
