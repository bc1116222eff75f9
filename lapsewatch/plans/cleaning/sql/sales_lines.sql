-- Lines with positive quantity and price, with their amount.
SELECT *, quantity * unit_price::DECIMAL(38, 4) AS total_price
FROM invoice_lines
WHERE quantity > 0 AND unit_price > 0
