SELECT * FROM {typed_customers raw_customers}
