SELECT
    panel, position, coalesce(label, 'Unknown') AS label, region, {dollars total} AS total_text,
    {dollars average::VARCHAR::DECIMAL(38, 12)} AS average_text,
    number_of_customers, number_of_orders, churned_text
FROM (
    SELECT
        'revenue' AS panel, row_number() OVER (ORDER BY position) AS position,
        order_year_month AS label, total_revenue AS total
    FROM month_report
    WHERE order_year_month BETWEEN '2023-01' AND '2024-06'
    UNION ALL BY NAME
    SELECT
        'customers' AS panel, row_number() OVER (ORDER BY churned, position) AS position,
        name AS label, region, total_spend AS total, if(churned, 'Yes', 'No') AS churned_text
    FROM top_report
    WHERE contains(lower(name), 'mar') OR contains(lower(region), 'mar')
    UNION ALL BY NAME
    SELECT 'categories' AS panel, position, category AS label, total_revenue AS total
    FROM category_report
    UNION ALL BY NAME
    SELECT
        'regions' AS panel, position, region AS label, total_revenue AS total,
        average_revenue_per_customer AS average, number_of_customers, number_of_orders
    FROM region_report
)
