-- Totals at every level of segment, tier and action.
SELECT coalesce(segment, 'All') AS segment, coalesce(revenue_tier, 'All') AS revenue_tier,
       coalesce(recommended_action, 'All') AS recommended_action, count(*) AS customers, sum(monetary) AS revenue,
       sum(frequency)::BIGINT AS order_count, sum(if(segment_priority BETWEEN 8 AND 10, monetary, 0)) AS at_risk_revenue
FROM {{segment_view}}
GROUP BY CUBE (segment, revenue_tier, recommended_action)
HAVING customers > 0
