SELECT * FROM changed_orders
