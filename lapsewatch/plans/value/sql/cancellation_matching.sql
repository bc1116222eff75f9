-- Each cancellation with the latest earlier purchase of the same product by the same customer.
WITH candidates AS (
    SELECT customer_id, stock_code, invoice_date AS original_date, max(invoice_no) AS original_invoice_no,
           sum(quantity)::BIGINT AS bought_quantity
    FROM {{purchase_lines}}
    GROUP BY 1, 2, 3
)
SELECT c.invoice_no, c.customer_id, c.stock_code, c.invoice_date, c.quantity,
       original_date, original_invoice_no, bought_quantity,
       if(original_date IS NULL, 'unmatched', if(c.quantity < -bought_quantity, 'excess', 'matched')) AS status
FROM (SELECT * FROM invoice_lines WHERE invoice_no LIKE 'C%' AND quantity < 0) AS c
ASOF LEFT JOIN candidates AS p
  ON c.customer_id = p.customer_id AND c.stock_code = p.stock_code AND c.invoice_date >= p.original_date
