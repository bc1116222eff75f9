-- Customers on whom the score table and the audit copy disagree.
WITH compared AS (
    SELECT customer_id, count(s.customer_id) > 0 AS in_table, count(a.customer_id) AS audit_versions,
           any_value(concat_ws(',',
               if(s.recency = a.recency, NULL, 'recency'), if(s.frequency = a.frequency, NULL, 'frequency'),
               if(s.monetary = a.monetary, NULL, 'monetary'), if(s.r_score = a.r_score, NULL, 'r_score'),
               if(s.f_score = a.f_score, NULL, 'f_score'), if(s.m_score = a.m_score, NULL, 'm_score'),
               if(s.rfm_score = a.rfm_score, NULL, 'rfm_score'), if(s.rfm_segment = a.rfm_segment, NULL, 'rfm_segment')
           )) AS differences
    FROM stored_scores AS s
    FULL JOIN (SELECT DISTINCT * FROM audit_scores WHERE customer_id IS NOT NULL) AS a USING (customer_id)
    GROUP BY 1
)
SELECT customer_id,
       CASE WHEN NOT in_table THEN 'only_audit' WHEN audit_versions = 0 THEN 'only_table'
            WHEN audit_versions > 1 THEN 'conflicting' WHEN differences <> '' THEN 'different' END AS status,
       audit_versions, if(status = 'different', differences, NULL) AS differing_columns
FROM compared
WHERE status IS NOT NULL
