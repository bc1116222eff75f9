-- Labels, customers and revenue of every score combination.
WITH grid AS (
    WITH stored_scores AS (SELECT *, 0 AS monetary FROM {{score_combinations}})
    SELECT * EXCLUDE (monetary, revenue_tier) FROM {{segment_view}}
)
SELECT grid.*, count(customer_id) AS customers, coalesce(sum(monetary), 0) AS revenue
FROM grid LEFT JOIN stored_scores USING (r_score, f_score, m_score)
GROUP BY ALL
