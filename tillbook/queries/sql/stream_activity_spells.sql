WITH bought AS (SELECT * FROM purchases WHERE customer_id IS NOT NULL),
starts AS (
    SELECT customer_id, order_date AS spell_start
    FROM (SELECT DISTINCT customer_id, order_date FROM bought)
    QUALIFY coalesce(
        order_date - lag(order_date) OVER (PARTITION BY customer_id ORDER BY order_date) > 90, true
    )
)
SELECT
    b.customer_id,
    spell_start,
    max(order_date) AS spell_end,
    count(*) AS order_rows,
    coalesce(sum(stated), 0)::DOUBLE AS stated_spend
FROM bought b ASOF JOIN starts s ON b.customer_id = s.customer_id AND order_date >= spell_start
GROUP BY ALL
