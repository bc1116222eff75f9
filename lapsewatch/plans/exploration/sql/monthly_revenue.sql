-- Revenue per month, labelled in thousands rounded half to even.
SELECT year_month, (row_number() OVER (ORDER BY year_month))::INT AS place, revenue,
       '£' || (floor(revenue + if(revenue % 2000 = 500, 0, 500))::HUGEINT // 1000) || 'K' AS revenue_label
FROM (SELECT strftime(invoice_date, '%Y-%m') AS year_month, sum(total_price) AS revenue FROM {{sales_lines}} GROUP BY 1)
WHERE year_month IS NOT NULL
