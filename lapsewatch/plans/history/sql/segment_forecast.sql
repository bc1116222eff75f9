-- Twelve steps of the segment chain from the last scored month.
WITH RECURSIVE history AS MATERIALIZED {{monthly_score_backfill}}, today AS (
    SELECT segment, count(*) FILTER (score_month = (SELECT max(score_month) FROM history)) AS customers
    FROM history
    GROUP BY 1
), rates AS MATERIALIZED (
    SELECT from_segment, to_segment, coalesce(moves / nullif(sum(moves) OVER (PARTITION BY from_segment), 0), 1) AS rate
    FROM (
        SELECT from_segment, to_segment, moves FROM {{segment_transition_rates}}
        UNION ALL SELECT segment, segment, 0 FROM today
    )
), steps(months_ahead, segment, expected_customers) AS (
    SELECT 0, segment, customers::DOUBLE FROM today
    UNION ALL
    SELECT months_ahead + 1, to_segment, sum(expected_customers * rate)
    FROM steps JOIN rates ON from_segment = segment
    WHERE months_ahead < 12
    GROUP BY 1, 2
)
SELECT * FROM steps
