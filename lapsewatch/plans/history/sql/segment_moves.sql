-- Each customer's segments in successive scored months.
WITH history AS MATERIALIZED (
    SELECT *, dense_rank() OVER (ORDER BY score_month) AS step FROM {{monthly_score_backfill}}
)
SELECT a.customer_id, a.segment AS from_segment, b.segment AS to_segment, b.monetary - a.monetary AS gain
FROM history AS a JOIN history AS b ON a.customer_id = b.customer_id AND b.step = a.step + 1
