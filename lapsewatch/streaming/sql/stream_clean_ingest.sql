-- The outcome of each feed line.
WITH invoice_lines AS {{feed_lines}}
SELECT line_id, outcome, invoice_no, invoice_date, customer_id, total_price FROM {{line_outcomes}}
