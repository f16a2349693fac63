SELECT
    file_id,
    record_no - 1 AS record_no,
    [
        CASE WHEN field LIKE '"%"' THEN replace(field[2:-2], '""', '"') ELSE field END
        FOR field IN regexp_extract_all(line || ',', '((?:"[^"]*"|[^",])*),', 1)
    ] AS fields
FROM (
    SELECT file_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS record_no
    FROM (
        SELECT
            file_id,
            [
                line
                FOR line IN regexp_extract_all(
                    regexp_replace(content, '^' || chr(65279), '') || chr(13) || chr(10),
                    '((?:"[^"]*"|[^"\n])*?)\r?\n',
                    1
                )
                IF line <> ''
            ] AS lines
        FROM export_files
    )
)
