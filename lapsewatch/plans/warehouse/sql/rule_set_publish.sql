WITH rules AS (
    SELECT *, row_number() OVER (PARTITION BY rule_set ORDER BY rule_order, rule_id) AS number FROM draft_rules
), tried AS (
    SELECT *, (r_score < r_min OR r_score > r_max OR f_score < f_min OR f_score > f_max
               OR m_score < m_min OR m_score > m_max) IS NOT TRUE AS holds
    FROM rules, {{segment_view}}
)
SELECT rule_set, customer_id, monetary,
       coalesce(arg_min(segment_name, number) FILTER (holds), 'Others') AS segment,
       coalesce(min(number) FILTER (holds), count(*) + 1)::INTEGER AS segment_priority,
       any_value(if(r_score <= 2 AND f_score >= 4 AND m_score >= 4, 'VIP Win-Back Offer', recommended_action))
           AS recommended_action,
       if(monetary < 500, 'Low Value', if(monetary < 2500, 'Mid Value', 'High Value')) AS revenue_tier
FROM tried
GROUP BY rule_set, customer_id, monetary
