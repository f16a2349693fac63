WITH cells AS (
    SELECT
        product,
        date_trunc('month', order_date) AS month,
        count(*) AS orders,
        coalesce(sum(amount), 0) AS revenue
    FROM enriched_sales
    WHERE order_date IS NOT NULL
    GROUP BY ALL
),
pairs AS (
    SELECT
        coalesce(new.month, old.month + INTERVAL 1 MONTH) AS month,
        old.revenue AS before,
        new.revenue AS after,
        -- The old revenue scaled to the new number of orders, in millionths with halves rounded out.
        sign(before) * (
            (2 * (abs(before) * 1000000)::HUGEINT * new.orders + old.orders) // (2 * old.orders)
        )::DECIMAL(30, 0) * 0.000001 AS at_old_prices
    FROM cells old
    FULL JOIN cells new
        ON old.product IS NOT DISTINCT FROM new.product AND old.month + INTERVAL 1 MONTH = new.month
)
SELECT
    strftime(month, '%Y-%m') AS order_year_month,
    coalesce(sum(before), 0)::DOUBLE AS previous_revenue,
    coalesce(sum(at_old_prices - before), 0)::DOUBLE AS volume_effect,
    coalesce(sum(after - at_old_prices), 0)::DOUBLE AS price_effect,
    coalesce(sum(after) FILTER (before IS NULL), 0)::DOUBLE AS gained_products,
    coalesce(-sum(before) FILTER (after IS NULL), 0)::DOUBLE AS lost_products,
    coalesce(sum(after), 0)::DOUBLE AS revenue
FROM pairs
WHERE month <= (SELECT max(month) FROM cells)
GROUP BY month
