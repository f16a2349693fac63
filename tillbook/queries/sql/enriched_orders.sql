SELECT * EXCLUDE (stated) REPLACE (amount::DOUBLE AS amount, unit_price::DOUBLE AS unit_price)
FROM enriched
