SELECT *, false AS is_update FROM customer_versions
UNION ALL
SELECT *, true FROM {typed_customers customer_updates}
