-- Revenue per freshly scored segment, and the part that is at risk.
SELECT segment, segment_priority, count(*) AS customers, sum(monetary) AS revenue,
       coalesce(revenue / nullif(sum(revenue) OVER (), 0), 0) AS revenue_share,
       count(*) FILTER (monetary >= 5000) AS high_value_customers,
       segment IN ('At Risk', 'Cannot Lose Them', 'Hibernating') AS at_risk, if(at_risk, revenue, 0) AS revenue_at_stake
FROM {{current_segments}}
GROUP BY 1, 2
