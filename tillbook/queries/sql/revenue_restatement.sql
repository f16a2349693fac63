SELECT
    order_year_month,
    coalesce(b.revenue, 0)::DOUBLE AS revenue_before,
    coalesce(a.revenue, 0)::DOUBLE AS revenue_after,
    (coalesce(a.revenue, 0) - coalesce(b.revenue, 0))::DOUBLE AS difference,
    CASE
        WHEN b.revenue IS NULL THEN 'added'
        WHEN a.revenue IS NULL THEN 'removed'
        WHEN a.revenue <> b.revenue THEN 'changed'
        ELSE 'same'
    END AS outcome
FROM {revenue_by_month cleaned_orders} b
FULL JOIN {revenue_by_month {filled_orders changed_orders}} a USING (order_year_month)
