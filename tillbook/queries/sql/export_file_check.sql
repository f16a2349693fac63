SELECT
    file_id,
    dataset,
    CASE
        WHEN header IS NULL THEN 'empty'
        WHEN absent <> [] THEN 'missing_columns'
        WHEN count(fields) = 0 THEN 'header_only'
        ELSE 'ok'
    END AS verdict,
    coalesce(array_to_string(absent, ','), '') AS missing_columns,
    coalesce(len([name FOR name IN header IF NOT list_contains(required, name)]), 0)
        AS extra_columns,
    count(fields) AS record_count,
    count(*) FILTER (len(fields) < len(header)) AS short_records,
    count(*) FILTER (len(fields) > len(header)) AS long_records,
    first_file_id
FROM file_headers
LEFT JOIN (SELECT * FROM file_lines WHERE record_no > 0) USING (file_id)
GROUP BY file_id, dataset, header, absent, required, first_file_id
