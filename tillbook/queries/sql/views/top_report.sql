SELECT customer_id, name, region, total_spend, churned, spend_rank AS position
FROM spenders
WHERE spend_rank <= 10
