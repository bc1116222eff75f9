-- Every feed line counted in the seven windows that cover its day.
SELECT window_start, sum(greatest(amount, 0)) AS sales_revenue, sum(greatest(-amount, 0)) AS returned_value,
       returned_value / nullif(sales_revenue, 0) AS return_rate
FROM (
    SELECT invoice_date::DATE - unnest([0, 1, 2, 3, 4, 5, 6]) AS window_start,
           quantity * unit_price::DECIMAL(38, 4) AS amount
    FROM {{feed_lines}}
    WHERE invoice_date IS NOT NULL AND unit_price > 0 AND quantity <> 0
)
GROUP BY 1
