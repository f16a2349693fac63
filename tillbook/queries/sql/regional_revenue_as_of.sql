SELECT
    order_year_month,
    coalesce(valid.region, 'Unknown') AS region,
    count(*) AS order_rows,
    coalesce(sum(amount), 0)::DOUBLE AS revenue,
    coalesce(sum(amount) FILTER (valid.region <> latest.region), 0)::DOUBLE AS moved_revenue
FROM purchases o
LEFT JOIN periods valid
    ON o.customer_id = valid.customer_id
    AND order_date >= if(valid.version_no = 1, DATE '-infinity', valid.valid_from)
    AND order_date < coalesce(valid.valid_to, DATE 'infinity')
LEFT JOIN (SELECT * FROM periods WHERE valid_to IS NULL) latest ON o.customer_id = latest.customer_id
GROUP BY 1, 2
