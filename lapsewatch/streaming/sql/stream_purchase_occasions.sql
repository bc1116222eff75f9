-- Feed purchases in time order, cut wherever more than 30 minutes pass.
WITH invoice_lines AS {{feed_lines}}, marked AS (
    SELECT *, lag(invoice_date) OVER (PARTITION BY customer_id ORDER BY invoice_date) AS previous_date,
           invoice_date > previous_date + INTERVAL 30 MINUTE AS cut
    FROM {{purchase_lines}}
)
SELECT customer_id, min(invoice_date) AS started_at, max(invoice_date) AS ended_at, count(*) AS line_count,
       count(DISTINCT invoice_no) AS invoices, sum(total_price) AS revenue
FROM (SELECT *, count(*) FILTER (cut) OVER (PARTITION BY customer_id ORDER BY invoice_date) AS occasion FROM marked)
GROUP BY customer_id, occasion
