-- What exact copies add to each customer's revenue. A total rounds up to a tier's floor from half a penny below it.
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY line) AS copy_no FROM {{clean_invoice_lines}} AS line
), customers AS (
    SELECT customer_id, count(*) FILTER (copy_no > 1) AS surplus_lines,
           sum(total_price) FILTER (copy_no > 1) AS surplus_revenue, sum(total_price) AS monetary
    FROM numbered
    GROUP BY 1
)
SELECT *, (monetary >= 999.995 AND monetary - surplus_revenue < 999.995)
          OR (monetary >= 4999.995 AND monetary - surplus_revenue < 4999.995) AS tier_changes
FROM customers
WHERE surplus_lines > 0
