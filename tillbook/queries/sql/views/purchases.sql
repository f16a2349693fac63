SELECT * FROM cleaned_orders WHERE status = 'completed' AND order_date IS NOT NULL
