SELECT * REPLACE (
    {value name} AS name, {value email} AS email, coalesce({value region}, 'Unknown') AS region
)
FROM cleaned_customers
