-- Monthly revenue without and with the feed.
WITH invoice_lines AS {{history_and_feed}}
SELECT strftime(invoice_date, '%Y-%m') AS year_month, sum(if(line_id IS NULL, total_price, 0)) AS revenue_before,
       count(line_id) AS added_lines, sum(total_price) AS revenue_after,
       CASE added_lines WHEN 0 THEN 'unchanged' WHEN count(*) THEN 'new' ELSE 'restated' END AS status
FROM {{sales_lines}}
WHERE invoice_date IS NOT NULL
GROUP BY 1
