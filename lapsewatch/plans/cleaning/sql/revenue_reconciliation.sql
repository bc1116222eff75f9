-- Monthly bridge from the ledger total to clean revenue.
SELECT coalesce(strftime(invoice_date, '%Y-%m'), 'undated') AS year_month,
       sum(amount) AS ledger_total,
       sum(if(NOT sale, amount, 0)) AS non_sales,
       sum(if(sale, amount, 0)) AS sales_revenue,
       sum(if(sale AND customer_id IS NULL, amount, 0)) AS anonymous_revenue,
       sum(if(sale AND customer_id IS NOT NULL AND cancelled, amount, 0)) AS cancelled_revenue,
       sum(if(sale AND customer_id IS NOT NULL AND NOT cancelled, amount, 0)) AS clean_revenue
FROM (
    SELECT *, quantity * unit_price::DECIMAL(38, 4) AS amount, quantity > 0 AND unit_price > 0 AS sale,
           coalesce(invoice_no LIKE 'C%', false) AS cancelled
    FROM invoice_lines
)
WHERE amount IS NOT NULL
GROUP BY 1
