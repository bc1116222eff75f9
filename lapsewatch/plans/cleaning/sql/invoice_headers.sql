-- Lines rolled up to invoices.
SELECT invoice_no, count(*) AS line_count, min(invoice_date) AS first_at, max(invoice_date) AS last_at,
       count(DISTINCT customer_id) AS customers, count(DISTINCT country) AS countries,
       coalesce(sum(quantity * unit_price::DECIMAL(38, 4)), 0) AS net_amount,
       invoice_no LIKE 'C%' AS is_cancellation,
       customers > 1 OR countries > 1 OR count(DISTINCT invoice_date::DATE) > 1 AS conflicting
FROM invoice_lines
WHERE invoice_no IS NOT NULL
GROUP BY 1
