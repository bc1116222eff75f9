-- Scores with each country as its own population.
WITH population_lines AS (SELECT country AS population, * FROM {{clean_invoice_lines}} WHERE country IS NOT NULL)
SELECT population AS country, * EXCLUDE (population) FROM {{population_scores}}
