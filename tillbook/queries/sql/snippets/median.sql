round(
    (list_sort(list($1))[(count($1) + 1) // 2] + list_sort(list($1))[count($1) // 2 + 1]) * 0.5, 4
)::DECIMAL(20, 4)
