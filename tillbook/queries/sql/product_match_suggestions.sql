WITH unlisted AS (
    SELECT product, lower(product) AS text, count(*) AS order_rows
    FROM cleaned_orders ANTI JOIN catalogue ON product = product_name
    WHERE {value product} IS NOT NULL
    GROUP BY product
),
listed AS (SELECT DISTINCT product_name, lower({strip product_name}) AS text FROM catalogue),
-- DuckDB counts edits in bytes, so every letter is first replaced by a code of one byte.
letters AS (
    SELECT text, string_split(text, '') AS spelled
    FROM (SELECT text FROM unlisted UNION SELECT text FROM listed)
),
coded AS (
    SELECT
        text,
        coalesce(array_to_string(
            [chr(list_position(alphabet, letter)) FOR letter IN spelled IF letter <> ''], ''
        ), '') AS code
    FROM letters, (SELECT list_distinct(flatten(list(spelled))) AS alphabet FROM letters)
),
nearest AS (
    SELECT product, product_name AS suggested_name, levenshtein(u.code, l.code) AS distance
    FROM (SELECT * FROM unlisted JOIN coded USING (text)) u
    JOIN (SELECT * FROM listed JOIN coded USING (text)) l
        ON length(u.code) BETWEEN length(l.code) - 2 AND length(l.code) + 2
    QUALIFY row_number() OVER (PARTITION BY product ORDER BY distance, product_name) = 1
)
SELECT product, order_rows, suggested_name, distance
FROM unlisted LEFT JOIN (SELECT * FROM nearest WHERE distance <= 2) USING (product)
