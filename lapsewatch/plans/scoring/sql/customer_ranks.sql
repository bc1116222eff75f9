-- Ascending places by frequency and by revenue.
SELECT customer_id, frequency, monetary,
       row_number() OVER (ORDER BY frequency, customer_id) AS frequency_rank,
       row_number() OVER (ORDER BY monetary, customer_id) AS monetary_rank
FROM {{customer_metrics}}
WHERE recency IS NOT NULL
