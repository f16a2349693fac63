SELECT
    customer_id,
    total_spend::DOUBLE AS total_spend,
    spend_rank,
    so_far / everything AS cumulative_share,
    CASE
        WHEN (so_far - total_spend) * 100 < everything * 80 THEN 'A'
        WHEN (so_far - total_spend) * 100 < everything * 95 THEN 'B'
        ELSE 'C'
    END AS tier
FROM (
    SELECT
        *,
        sum(total_spend) OVER (ORDER BY spend_rank) AS so_far,
        sum(total_spend) OVER () AS everything
    FROM spenders
    WHERE total_spend > 0
)
