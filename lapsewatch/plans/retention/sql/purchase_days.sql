-- Each customer's revenue per calendar day.
SELECT customer_id, invoice_date::DATE AS trade_day, sum(total_price) AS revenue FROM {{purchase_lines}} GROUP BY 1, 2
