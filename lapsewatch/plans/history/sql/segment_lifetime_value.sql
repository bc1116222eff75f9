-- Thirty-six steps of value iteration over the segment chain.
WITH RECURSIVE rewards AS MATERIALIZED (
    SELECT segment, coalesce(avg(gain), 0) AS monthly_revenue
    FROM (SELECT DISTINCT segment FROM {{monthly_score_backfill}}) LEFT JOIN {{segment_moves}} ON from_segment = segment
    GROUP BY 1
), rates AS MATERIALIZED (
    SELECT from_segment, to_segment, rate FROM {{segment_transition_rates}}
    UNION ALL SELECT segment, segment, 0 FROM rewards
), steps(step, segment, lifetime_value) AS (
    SELECT 0, segment, 0::DOUBLE FROM rewards
    UNION ALL
    SELECT step + 1, from_segment, any_value(monthly_revenue) + 0.99 * sum(rate * lifetime_value)
    FROM steps JOIN rates ON to_segment = steps.segment JOIN rewards ON rewards.segment = from_segment
    WHERE step < 36
    GROUP BY 1, 2
)
SELECT segment, monthly_revenue, lifetime_value FROM steps JOIN rewards USING (segment) WHERE step = 36
