WITH RECURSIVE links AS (
    SELECT DISTINCT a.customer_id AS one, b.customer_id AS other
    FROM customer_versions a JOIN customer_versions b USING (email)
    WHERE a.is_valid_email AND a.customer_id <> b.customer_id
),
reached AS (
    SELECT customer_id, customer_id AS member FROM customer_versions WHERE customer_id IS NOT NULL
    UNION
    SELECT customer_id, other FROM reached JOIN links ON member = one
)
SELECT customer_id, min(member) AS group_id, count(*) AS group_size FROM reached GROUP BY ALL
