-- Sales with their month.
SELECT *, coalesce(strftime(invoice_date, '%Y-%m'), 'undated') AS year_month FROM {{sales_lines}}
