SELECT * EXCLUDE (churned) REPLACE (total_spend::DOUBLE AS total_spend) FROM spenders
