SELECT * REPLACE (coalesce(category, 'Unknown') AS category) FROM enriched WHERE status = 'completed'
