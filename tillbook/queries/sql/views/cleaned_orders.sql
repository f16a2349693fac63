SELECT * FROM {filled_orders raw_orders}
