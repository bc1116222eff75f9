-- Clean lines that have a date.
SELECT * FROM {{clean_invoice_lines}} WHERE invoice_date IS NOT NULL
