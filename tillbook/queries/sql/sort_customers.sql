SELECT
    customer_id, name, region, total_spend::DOUBLE AS total_spend, churned,
    row_number() OVER (ORDER BY nfc_normalize(coalesce(name, '')) COLLATE en, spend_rank) AS by_name,
    row_number() OVER (ORDER BY nfc_normalize(region) COLLATE en DESC, spend_rank) AS by_region,
    row_number() OVER (ORDER BY total_spend, spend_rank) AS by_spend,
    row_number() OVER (ORDER BY churned, spend_rank) AS by_churned
FROM spenders
