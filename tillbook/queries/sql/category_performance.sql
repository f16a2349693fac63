SELECT * REPLACE (total_revenue::DOUBLE AS total_revenue) FROM category_report
