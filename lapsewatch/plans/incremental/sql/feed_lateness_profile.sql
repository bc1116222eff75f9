-- Redeliveries and delays per posting day.
WITH delivered AS (
    SELECT posted_at::DATE AS posted_day, count(*) AS copies,
           floor((epoch_us(posted_at) - epoch_us(invoice_date)) / 1e6)::BIGINT AS delay
    FROM invoice_feed
    GROUP BY line_id, posted_at, invoice_date
), daily AS (
    SELECT posted_day, sum(copies)::BIGINT AS deliveries, count(*) AS line_count, count(*) - count(delay) AS undated,
           count(*) FILTER (delay < 0) AS early_lines, count(*) FILTER (delay > 259200) AS late_lines,
           list(delay ORDER BY delay) FILTER (delay IS NOT NULL) AS v
    FROM delivered
    GROUP BY 1
)
SELECT * EXCLUDE (v), v[(len(v) + 1) // 2] AS p50_delay, v[(95 * len(v) + 99) // 100] AS p95_delay, v[-1] AS max_delay
FROM daily
