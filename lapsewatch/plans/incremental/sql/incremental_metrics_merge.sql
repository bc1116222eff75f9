-- Customer totals over history and feed at once.
WITH invoice_lines AS {{history_and_feed}}
SELECT customer_id, max(invoice_date) AS last_purchase, count(DISTINCT invoice_no) AS frequency,
       sum(total_price) AS monetary, strftime(max(posted_at), '%Y-%m') AS last_batch
FROM {{clean_invoice_lines}}
GROUP BY 1
