-- Each segment's ten products with the most revenue.
WITH sized AS (
    SELECT customer_id, segment, count(*) OVER (PARTITION BY segment) AS members FROM {{current_segments}}
)
SELECT segment, stock_code,
       (row_number() OVER (PARTITION BY segment ORDER BY sum(total_price) DESC, stock_code))::INT AS place,
       sum(total_price) AS revenue, count(DISTINCT customer_id) AS buyers, buyers / any_value(members) AS buyer_share
FROM {{clean_invoice_lines}} JOIN sized USING (customer_id)
WHERE stock_code IS NOT NULL
GROUP BY 1, 2
QUALIFY place <= 10
