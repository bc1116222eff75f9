-- Labels for the stored scores, as a decision tree that is independent of the library's ordered rule lists.
WITH segmented AS (
    SELECT *, CASE
        WHEN r_score > 3 THEN CASE
            WHEN f_score < 3 THEN if(r_score = 5, 'Recent Customers', 'Promising')
            ELSE if(r_score = 5 AND f_score > 3, 'Champions', 'Loyal Customers') END
        WHEN r_score = 3 THEN CASE
            WHEN f_score < 3 THEN if(m_score < 3, 'Others', 'About to Sleep')
            ELSE if(m_score < 3, 'Need Attention', 'Potential Loyalists') END
        WHEN f_score > 3 THEN 'At Risk'
        WHEN m_score > 2 THEN 'About to Sleep'
        WHEN f_score = 3 THEN 'At Risk'
        ELSE CASE r_score WHEN 2 THEN 'Hibernating' WHEN 1 THEN 'Lost' ELSE 'Others' END
    END AS segment
    FROM stored_scores
)
SELECT *,
       list_position(['Champions', 'Loyal Customers', 'Potential Loyalists', 'Recent Customers', 'Promising',
                      'Need Attention', 'About to Sleep', 'At Risk', 'Cannot Lose Them', 'Hibernating', 'Lost',
                      'Others'], segment) AS segment_priority,
       CASE WHEN segment = 'Champions' THEN 'Reward & Upsell'
            WHEN segment = 'Loyal Customers' THEN 'Loyalty Program'
            WHEN r_score < 3 AND f_score > 2 THEN 'Immediate Re-engagement Campaign'
            WHEN r_score < 4 AND f_score < 4 AND m_score > 2 THEN 'Email Re-activation'
            ELSE 'Standard Newsletter' END AS recommended_action,
       if(monetary < 1000, 'Low Value', if(monetary < 5000, 'Mid Value', 'High Value')) AS revenue_tier
FROM segmented
