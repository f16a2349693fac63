SELECT
    coalesce(order_year_month, 'undated') AS order_year_month,
    coalesce(category, 'Unknown') AS category,
    count(*) FILTER (status = 'completed') AS completed_rows,
    count(*) FILTER (status = 'pending') AS pending_rows,
    count(*) FILTER (status = 'cancelled') AS cancelled_rows,
    count(*) FILTER (status = 'refunded') AS refunded_rows,
    (cancelled_rows + refunded_rows) / nullif(count(*) - pending_rows, 0) AS loss_rate,
    coalesce(sum(amount) FILTER (status = 'pending'), 0)::DOUBLE AS pending_amount,
    coalesce(sum(amount) FILTER (status IN ('cancelled', 'refunded')), 0)::DOUBLE AS lost_amount
FROM enriched
GROUP BY 1, 2
