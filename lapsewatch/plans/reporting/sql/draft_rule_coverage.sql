-- Every rule tried on every customer and every score combination.
WITH rules AS (
    SELECT * FROM draft_rules UNION ALL BY NAME SELECT DISTINCT rule_set, 'Others' AS segment_name FROM draft_rules
), subjects AS (
    SELECT * FROM stored_scores UNION ALL BY NAME SELECT * FROM {{score_combinations}}
), wins AS (
    SELECT rule_set, rule_id, customer_id, monetary
    FROM subjects JOIN rules
      ON r_score BETWEEN coalesce(r_min, r_score) AND coalesce(r_max, r_score)
     AND f_score BETWEEN coalesce(f_min, f_score) AND coalesce(f_max, f_score)
     AND m_score BETWEEN coalesce(m_min, m_score) AND coalesce(m_max, m_score)
    QUALIFY 1 = row_number() OVER (
        PARTITION BY rule_set, customer_id, r_score, f_score, m_score ORDER BY rule_order NULLS LAST, rule_id)
)
SELECT rules.rule_set, rules.rule_id, segment_name, (count(wins.rule_set) - count(customer_id))::INT AS cells,
       count(customer_id) AS customers, coalesce(sum(monetary), 0) AS revenue, cells = 0 AS unreachable
FROM rules LEFT JOIN wins ON wins.rule_set = rules.rule_set AND wins.rule_id IS NOT DISTINCT FROM rules.rule_id
GROUP BY 1, 2, 3
