-- The audit copy's valid rows, for customers who have exactly one distinct valid row.
SELECT *
FROM (
    SELECT DISTINCT customer_id, recency, frequency, monetary, r_score, f_score, m_score, rfm_score, rfm_segment
    FROM audit_scores
    WHERE COLUMNS(*) IS NOT NULL AND least(r_score, f_score, m_score) >= 1 AND greatest(r_score, f_score, m_score) <= 5
      AND rfm_score = r_score::BIGINT + f_score + m_score AND rfm_segment = concat(r_score, f_score, m_score)
)
QUALIFY count(*) OVER (PARTITION BY customer_id) = 1
