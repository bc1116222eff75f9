-- Unbroken stays in a segment: within one, the two row numbers keep the same difference.
WITH islands AS (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY score_month)
            - row_number() OVER (PARTITION BY customer_id, segment ORDER BY score_month) AS island
    FROM {{monthly_score_backfill}}
)
SELECT customer_id, min(score_month) AS from_month, max(score_month) AS to_month, count(*)::INT AS month_count, segment,
       lag(segment) OVER (PARTITION BY customer_id ORDER BY from_month) AS previous_segment,
       to_month = max(to_month) OVER () AS is_current
FROM islands
GROUP BY customer_id, segment, island
