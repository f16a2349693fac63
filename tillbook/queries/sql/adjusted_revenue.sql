SELECT
    order_year_month,
    total_revenue::DOUBLE AS published_revenue,
    (total_revenue - all_copies)::DOUBLE AS catalogue_repeats,
    (all_copies - one_copy)::DOUBLE AS resent_orders,
    (one_copy - without_slips)::DOUBLE AS decimal_slips,
    without_slips::DOUBLE AS adjusted_revenue
FROM month_report
JOIN (SELECT order_year_month, coalesce(sum(amount), 0) AS all_copies FROM purchases GROUP BY ALL)
    USING (order_year_month)
JOIN (
    SELECT
        order_year_month,
        coalesce(sum(amount), 0) AS one_copy,
        coalesce(sum(if(is_slip, product_median, amount)), 0) AS without_slips
    FROM (
        SELECT *, product_median > 0 AND amount > 20 * product_median AS is_slip
        FROM purchases
        QUALIFY order_id IS NULL OR
            row_number() OVER (PARTITION BY order_id, customer_id, product, amount, order_date) = 1
    )
    GROUP BY ALL
) USING (order_year_month)
