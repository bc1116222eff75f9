-- Sales to a known customer outside cancellation invoices.
SELECT *
FROM {{sales_lines}}
WHERE customer_id IS NOT NULL AND coalesce(invoice_no NOT LIKE 'C%', true)
