-- The first line at which each tier is reached, if it is a feed line.
-- A total rounds up to a tier's floor from half a penny below it.
WITH invoice_lines AS {{history_and_feed}}, ledger AS (
    SELECT customer_id, line_id, posted_at,
           sum(total_price) OVER (PARTITION BY customer_id ORDER BY posted_at NULLS FIRST, line_id) AS running_total
    FROM {{clean_invoice_lines}}
)
SELECT customer_id, revenue_tier, line_id, posted_at, running_total
FROM ledger JOIN (VALUES ('Mid Value', 999.995), ('High Value', 4999.995)) AS tiers(revenue_tier, least_total)
  ON running_total >= least_total
QUALIFY row_number() OVER (PARTITION BY customer_id, revenue_tier ORDER BY running_total) = 1 AND line_id IS NOT NULL
