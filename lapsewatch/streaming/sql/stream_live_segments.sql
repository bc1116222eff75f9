-- Segments over history and feed at once.
WITH invoice_lines AS {{history_and_feed}}
SELECT * EXCLUDE (segment_priority, revenue_tier) FROM {{current_segments}}
