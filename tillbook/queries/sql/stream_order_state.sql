SELECT
    order_id, change_no, customer_id, product, amount::DOUBLE AS amount, order_date, status,
    count(*) OVER same_order AS changes,
    bool_or(status = 'completed') OVER same_order AS ever_completed
FROM typed_changes
WINDOW same_order AS (PARTITION BY order_id)
QUALIFY change_no = max(change_no) OVER same_order
