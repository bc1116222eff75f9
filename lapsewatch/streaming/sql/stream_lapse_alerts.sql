-- Every purchase time that is followed by more than 90 days of silence, within the period that the feed covers.
WITH invoice_lines AS {{history_and_feed}}, bought AS MATERIALIZED {{purchase_lines}}, silences AS (
    SELECT customer_id, invoice_date AS last_purchase, invoice_date + INTERVAL 90 DAY AS lapsed_at,
           lead(invoice_date) OVER (PARTITION BY customer_id ORDER BY invoice_date) AS returned_at
    FROM (SELECT DISTINCT customer_id, invoice_date FROM bought)
)
SELECT * FROM silences
WHERE coalesce(returned_at > lapsed_at, true) AND lapsed_at < (SELECT max(invoice_date) FROM bought)
  AND coalesce(lapsed_at > (SELECT max(invoice_date) FROM bought WHERE line_id IS NULL), true)
