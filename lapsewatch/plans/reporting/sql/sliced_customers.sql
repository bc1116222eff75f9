-- Each saved selection with the customers in its tiers, and whether its segments show them.
SELECT slicer_id, customers.*, coalesce(len(segments), 0) = 0 OR list_contains(segments, segment) AS visible
FROM slicer_states
JOIN {{segment_view}} AS customers ON coalesce(len(tiers), 0) = 0 OR list_contains(tiers, revenue_tier)
