-- All urgent customers by descending revenue.
SELECT customer_id, row_number() OVER (ORDER BY monetary DESC, customer_id) AS place,
       recency, frequency, monetary, rfm_score, recommended_action
FROM {{segment_view}}
WHERE segment_priority IN (8, 9)
