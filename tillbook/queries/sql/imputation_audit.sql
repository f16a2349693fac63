SELECT
    product,
    count(*) AS order_rows,
    count(stated) AS stated_rows,
    max(product_median)::DOUBLE AS product_median,
    CASE
        WHEN count(amount) = count(stated) THEN 'none'
        WHEN count(filled_once) = count(amount) THEN 'product'
        ELSE 'global'
    END AS fill_source,
    (max(amount) FILTER (stated IS NULL))::DOUBLE AS fill_value,
    coalesce(sum(stated) FILTER (status = 'completed'), 0)::DOUBLE AS stated_revenue,
    coalesce(sum(amount) FILTER (status = 'completed' AND stated IS NULL), 0)::DOUBLE
        AS filled_revenue
FROM cleaned_orders
GROUP BY product
