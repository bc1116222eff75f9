-- The four standard lookups.
SELECT lookup_name, customer_id, recency, frequency, monetary, rfm_score, rfm_segment
FROM (
    SELECT 'customer' AS lookup_name, * FROM stored_scores WHERE customer_id IN (
        SELECT customer_id FROM invoice_feed WHERE posted_at::DATE = (SELECT max(posted_at)::DATE FROM invoice_feed))
    UNION ALL SELECT 'score', * FROM stored_scores WHERE rfm_score BETWEEN 13 AND 15
    UNION ALL SELECT 'recency', * FROM stored_scores WHERE recency BETWEEN 91 AND 120
    UNION ALL SELECT 'revenue', * FROM stored_scores WHERE monetary BETWEEN 5000 AND 10000
)
