-- The outcomes of each export's records.
WITH invoice_lines AS {{parsed_export}}
SELECT file_name, count(*) AS records, count(reason) AS rejected,
       count(*) FILTER (fate = 'no_customer') AS no_customer, count(*) FILTER (fate = 'bad_quantity') AS bad_quantity,
       count(*) FILTER (fate = 'bad_price') AS bad_price, count(*) FILTER (fate = 'cancelled') AS cancelled,
       count(*) FILTER (fate = 'clean') AS clean_lines, sum(if(fate = 'clean', total_price, 0)) AS clean_revenue
FROM (SELECT *, coalesce(reason, outcome) AS fate FROM {{line_outcomes}})
GROUP BY 1
