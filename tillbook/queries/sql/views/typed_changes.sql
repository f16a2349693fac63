SELECT DISTINCT * FROM {typed_orders order_updates} WHERE order_id IS NOT NULL
