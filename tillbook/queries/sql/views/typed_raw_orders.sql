SELECT * FROM {typed_orders raw_orders}
