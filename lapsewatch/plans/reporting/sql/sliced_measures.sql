-- The six measures under each saved selection.
SELECT slicer_id, sum(monetary) FILTER (visible) AS total_revenue, count(*) FILTER (visible) AS total_customers,
       avg(monetary) FILTER (visible) AS avg_customer_revenue,
       sum(monetary) FILTER (segment_priority BETWEEN 8 AND 10) AS at_risk_revenue,
       coalesce(count(*) FILTER (segment_priority BETWEEN 8 AND 10) / nullif(total_customers, 0), 0) AS at_risk_share,
       coalesce(total_revenue / (SELECT nullif(sum(monetary), 0) FROM stored_scores), 0) AS revenue_share
FROM slicer_states LEFT JOIN {{sliced_customers}} USING (slicer_id)
GROUP BY 1
