SELECT customer_id, name, email, region, signup_date, is_valid_email, row_order
FROM cleaned_customers
