-- Fresh scores, plus the stored ones that they do not cover.
WITH fresh AS MATERIALIZED {{rfm_scores}}
SELECT fresh.*,
       CASE WHEN old.customer_id IS NULL THEN 'inserted' WHEN old = fresh THEN 'unchanged' ELSE 'updated' END AS status,
       old.rfm_segment AS previous_rfm_segment
FROM fresh LEFT JOIN stored_scores AS old ON old.customer_id = fresh.customer_id
UNION ALL
SELECT *, 'stale', rfm_segment FROM stored_scores ANTI JOIN fresh USING (customer_id)
