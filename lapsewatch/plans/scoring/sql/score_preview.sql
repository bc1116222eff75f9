-- The ten lowest customer ids of the score table.
SELECT * FROM {{rfm_scores}} ORDER BY customer_id LIMIT 10
