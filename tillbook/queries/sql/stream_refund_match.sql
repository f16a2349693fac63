SELECT
    order_id, change_no, sale.customer_id, sale.received_at AS sold_at,
    refund.received_at AS refunded_at, sale.amount::DOUBLE AS sale_amount,
    refund.amount::DOUBLE AS refund_amount
FROM typed_raw_orders sale JOIN typed_changes refund USING (order_id)
WHERE sale.status = 'completed'
    AND refund.status = 'refunded'
    AND refund.received_at BETWEEN sale.received_at AND sale.received_at + INTERVAL 720 HOUR
