-- Visible customers and revenue by segment under each saved selection.
SELECT slicer_id, segment, count(*) AS customers,
       customers / sum(customers) OVER (PARTITION BY slicer_id) AS customer_share, sum(monetary) AS revenue,
       coalesce(revenue / (SELECT nullif(sum(monetary), 0) FROM stored_scores), 0) AS revenue_share,
       (row_number() OVER (PARTITION BY slicer_id ORDER BY revenue DESC, segment))::INT AS place
FROM {{sliced_customers}}
WHERE visible
GROUP BY 1, 2
