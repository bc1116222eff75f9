-- The view after a replacement: nothing of the old scores is left.
SELECT customer_id, recency, frequency, monetary, rfm_segment, segment, revenue_tier FROM {{current_segments}}
