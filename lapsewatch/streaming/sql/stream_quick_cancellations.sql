-- Of all equal purchases in the day before a cancellation, the latest.
WITH invoice_lines AS {{feed_lines}}
SELECT c.line_id AS cancel_line_id, p.line_id AS purchase_line_id, customer_id, stock_code, p.total_price AS amount,
       date_sub('minute', p.invoice_date, c.invoice_date) AS minutes_between
FROM invoice_lines AS c JOIN {{purchase_lines}} AS p USING (customer_id, stock_code, unit_price)
WHERE c.invoice_no LIKE 'C%' AND c.quantity = -p.quantity
  AND c.invoice_date BETWEEN p.invoice_date AND p.invoice_date + INTERVAL 24 HOUR
QUALIFY row_number() OVER (PARTITION BY c.line_id ORDER BY p.invoice_date DESC, p.line_id DESC) = 1
