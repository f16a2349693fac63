WITH first_deliveries AS (
    SELECT min(file_id) AS file_id FROM export_files GROUP BY dataset, file_name, content
),
all_orders AS (
    SELECT order_id, customer_id, product, amount, order_date, status, false AS is_branch
    FROM changed_orders
    UNION ALL
    SELECT order_id, customer_id, product, amount, order_date, status, true
    FROM order_records SEMI JOIN first_deliveries USING (file_id)
),
all_customers AS (
    SELECT customer_id, name, email, region, signup_date, [0, row_order] AS place FROM raw_customers
    UNION ALL
    SELECT customer_id, name, email, region, signup_date, [1, row_order] FROM customer_updates
    UNION ALL
    SELECT
        {field customer_id}, {field name}, {field email}, {field region}, {field signup_date},
        [2, file_id, record_no]
    FROM file_records SEMI JOIN first_deliveries USING (file_id)
    WHERE dataset = 'customers'
),
members AS (
    SELECT customer_id, {value name} AS name, coalesce({value region}, 'Unknown') AS region
    FROM {typed_customers all_customers}
    QUALIFY row_number() OVER (
        PARTITION BY customer_id ORDER BY signup_date DESC NULLS LAST, place DESC
    ) = 1
),
joined AS (
    SELECT
        order_id, o.customer_id, order_date, order_year_month, is_branch, c.name,
        status = 'completed' AS is_sale,
        if(status = 'completed', amount, NULL) AS sold,
        c.region IS NOT NULL AS is_known,
        coalesce(c.region, 'Unknown') AS region,
        coalesce(category, 'Unknown') AS category
    FROM {filled_orders all_orders} o
    LEFT JOIN members c ON o.customer_id IS NOT DISTINCT FROM c.customer_id
    LEFT JOIN catalogue ON {value o.product} IS NOT DISTINCT FROM product_name
),
report_lines AS (
    SELECT
        'monthly_revenue' AS report, row_number() OVER (ORDER BY order_year_month) AS position,
        order_year_month AS label, sum(sold) AS total, sum(sold) FILTER (is_branch) AS branch_total
    FROM joined
    WHERE is_sale AND order_year_month IS NOT NULL
    GROUP BY order_year_month
    UNION ALL BY NAME
    SELECT
        'top_customers' AS report,
        row_number() OVER (ORDER BY coalesce(sum(sold), 0) DESC, customer_id NULLS LAST) AS position,
        customer_id AS label, sum(sold) AS total, sum(sold) FILTER (is_branch) AS branch_total,
        name, region,
        NOT is_known OR coalesce(max(order_date) < (SELECT max(order_date) FROM joined) - 90, true)
            AS churned
    FROM joined
    WHERE is_sale
    GROUP BY customer_id, name, region, is_known
    QUALIFY position <= 10
    UNION ALL BY NAME
    SELECT
        'category_performance' AS report,
        row_number() OVER (ORDER BY coalesce(sum(sold), 0) DESC, category) AS position,
        category AS label, sum(sold) AS total, sum(sold) FILTER (is_branch) AS branch_total,
        avg(sold) AS average, count(order_id) AS number_of_orders
    FROM joined
    WHERE is_sale
    GROUP BY category
    UNION ALL BY NAME
    SELECT
        'regional_analysis' AS report, row_number() OVER (ORDER BY region) AS position,
        region AS label, sum(sold) AS total, sum(sold) FILTER (is_branch) AS branch_total,
        coalesce(sum(sold) / nullif(count(resident), 0), 0) AS average,
        count(order_id) AS number_of_orders, count(resident) AS number_of_customers
    FROM (SELECT * FROM joined UNION ALL BY NAME SELECT region, customer_id AS resident FROM members)
    GROUP BY region
)
SELECT
    report, position, label, name, region, coalesce(total, 0)::DOUBLE AS total,
    coalesce(branch_total, 0)::DOUBLE AS branch_total, average::DOUBLE AS average,
    number_of_orders, number_of_customers, churned
FROM report_lines
