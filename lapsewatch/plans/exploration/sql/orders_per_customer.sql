-- Distinct invoices with a sale, per customer.
SELECT customer_id, count(DISTINCT invoice_no) AS order_count
FROM {{sales_lines}}
WHERE customer_id IS NOT NULL
GROUP BY 1
