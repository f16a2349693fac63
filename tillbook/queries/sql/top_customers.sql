SELECT * REPLACE (total_spend::DOUBLE AS total_spend) FROM top_report
