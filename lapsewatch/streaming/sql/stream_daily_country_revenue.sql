-- Feed sales per day and country.
WITH invoice_lines AS {{feed_lines}}
SELECT invoice_date::DATE AS trade_day, country, count(*) AS line_count, sum(total_price) AS revenue,
       count(*) FILTER (is_late) AS late_lines, sum(if(is_late, total_price, 0)) AS late_revenue
FROM (SELECT *, posted_at > invoice_date + INTERVAL 72 HOUR AS is_late FROM {{sales_lines}})
WHERE invoice_date IS NOT NULL AND country IS NOT NULL
GROUP BY 1, 2
