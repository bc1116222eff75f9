-- Pooled month-to-month rates between segments.
SELECT from_segment, to_segment, count(*) AS moves, count(DISTINCT customer_id) AS customers,
       moves / sum(moves) OVER (PARTITION BY from_segment) AS rate
FROM {{segment_moves}}
GROUP BY 1, 2
