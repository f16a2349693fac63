SELECT search_no::BIGINT AS search_no, customer_id, name, region, total_spend::DOUBLE AS total_spend
FROM spenders
JOIN (VALUES (1, 'mar'), (2, chr(233)), (3, '%'), (4, '')) searches (search_no, term)
    ON contains(lower(coalesce(name, '')), term) OR contains(lower(region), term)
