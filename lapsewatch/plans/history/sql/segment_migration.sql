-- Stored segments against current ones.
SELECT coalesce(earlier.segment, 'Unscored') AS from_segment, coalesce(later.segment, 'Unscored') AS to_segment,
       count(*) AS customers, coalesce(sum(earlier.monetary), 0) AS old_revenue,
       coalesce(sum(later.monetary), 0) AS new_revenue
FROM {{segment_view}} AS earlier FULL JOIN {{current_segments}} AS later USING (customer_id)
GROUP BY 1, 2
