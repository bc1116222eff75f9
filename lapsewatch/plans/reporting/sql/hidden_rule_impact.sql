-- The customers whom the two hidden rules describe, by their present labels.
SELECT segment, 'Cannot Lose Them' AS proposed_segment, recommended_action, 'VIP Win-Back Offer' AS proposed_action,
       revenue_tier, count(*) AS customers, sum(monetary) AS revenue
FROM {{segment_view}}
WHERE r_score < 3 AND least(f_score, m_score) > 3
GROUP BY ALL
