-- Recency, frequency and unrounded revenue of each customer.
SELECT customer_id, last_purchase, snapshot_at,
       (epoch_us(snapshot_at) - epoch_us(last_purchase)) // 86400000000 AS recency, frequency, monetary
FROM (
    SELECT customer_id, max(invoice_date) AS last_purchase,
           max(max(invoice_date)) OVER () + INTERVAL 24 HOUR AS snapshot_at,
           count(DISTINCT invoice_no) AS frequency, sum(total_price) AS monetary
    FROM {{clean_invoice_lines}}
    GROUP BY 1
)
