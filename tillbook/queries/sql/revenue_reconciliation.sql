WITH exported AS (SELECT * FROM typed_raw_orders WHERE status = 'completed'),
kept AS (SELECT * FROM cleaned_orders WHERE status = 'completed')
SELECT stage, order_rows, coalesce(amount, 0)::DOUBLE AS amount
FROM (
    SELECT 'raw', count(*), sum(amount) FROM exported
    UNION ALL SELECT 'dropped', count(*), sum(amount) FROM exported
        WHERE order_id IS NULL AND customer_id IS NULL
    UNION ALL SELECT 'stated', count(stated), sum(stated) FROM kept
    UNION ALL SELECT 'product_filled', count(filled_once), sum(filled_once) FROM kept
        WHERE stated IS NULL
    UNION ALL SELECT 'global_filled', count(amount), sum(amount) FROM kept WHERE filled_once IS NULL
    UNION ALL SELECT 'clean', count(*), sum(amount) FROM kept
    UNION ALL
    SELECT
        'catalogue_repeats',
        count(*) - (SELECT count(*) FROM kept),
        sum(amount) - (SELECT sum(amount) FROM kept)
    FROM enriched_sales
    UNION ALL SELECT 'undated', count(*), sum(amount) FROM enriched_sales WHERE order_date IS NULL
    UNION ALL SELECT 'monthly', count(*), sum(amount) FROM enriched_sales
        WHERE order_date IS NOT NULL
) stages (stage, order_rows, amount)
