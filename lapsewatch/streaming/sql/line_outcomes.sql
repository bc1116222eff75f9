-- Each line with the first cleaning rule that it fails, and its amount if it is clean.
SELECT *, CASE WHEN customer_id IS NULL THEN 'no_customer' WHEN coalesce(quantity, 0) <= 0 THEN 'bad_quantity'
               WHEN coalesce(unit_price, 0) <= 0 THEN 'bad_price' WHEN invoice_no LIKE 'C%' THEN 'cancelled'
               ELSE 'clean' END AS outcome,
       if(outcome = 'clean', quantity * unit_price::DECIMAL(38, 4), NULL) AS total_price
FROM invoice_lines
