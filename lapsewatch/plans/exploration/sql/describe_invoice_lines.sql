-- Summary statistics of the raw numbers and dates.
WITH observations AS (
    SELECT unnest(['quantity', 'unit_price', 'customer_id', 'invoice_date']) AS column_name,
           unnest([quantity::DOUBLE, unit_price::DOUBLE, customer_id::DOUBLE, epoch(invoice_date)]) AS x
    FROM invoice_lines
)
SELECT column_name, count(x) AS value_count, favg(x) AS mean_value,
       if(column_name = 'invoice_date', NULL, stddev_samp(x)) AS std_value, min(x) AS min_value,
       quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75, max(x) AS max_value
FROM (VALUES ('quantity'), ('unit_price'), ('customer_id'), ('invoice_date')) AS described(column_name)
LEFT JOIN observations USING (column_name)
GROUP BY 1
