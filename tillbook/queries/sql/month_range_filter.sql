SELECT range_no::BIGINT AS range_no, order_year_month, total_revenue::DOUBLE AS total_revenue
FROM month_report
JOIN (
    VALUES
        (1, '2023-03', '2024-02'), (2, '2024-07', ''), (3, '', '2022-06'), (4, '2024-05', '2023-05')
) ranges (range_no, low, high)
    ON order_year_month >= low AND (high = '' OR order_year_month <= high)
