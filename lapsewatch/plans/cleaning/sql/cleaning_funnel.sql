-- Lines left after each cleaning rule.
WITH steps(step, rule_name, remaining) AS (
    SELECT 0, 'raw', count(*) FROM invoice_lines
    UNION ALL SELECT 1, 'customer', count(customer_id) FROM invoice_lines
    UNION ALL SELECT 2, 'quantity', count(customer_id) FROM invoice_lines WHERE quantity > 0
    UNION ALL SELECT 3, 'price', count(customer_id) FROM {{sales_lines}}
    UNION ALL SELECT 4, 'cancellation', count(*) FROM {{clean_invoice_lines}}
)
SELECT step, rule_name, remaining,
       coalesce(lag(remaining) OVER (ORDER BY step) - remaining, 0) AS removed,
       max(remaining) OVER () - remaining AS removed_total,
       coalesce((max(remaining) OVER () - remaining) / nullif(max(remaining) OVER (), 0), 0) AS removed_share
FROM steps
