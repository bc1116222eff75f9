WITH stores AS (
    SELECT 'invoice_lines' AS store_name, true AS holds_lines, customer_id, invoice_date,
           quantity * unit_price::DECIMAL(28, 4) AS amount FROM invoice_lines
    UNION ALL SELECT 'invoice_feed', true, customer_id, invoice_date, quantity * unit_price::DECIMAL(28, 4) FROM invoice_feed
    UNION ALL SELECT 'stored_scores', false, customer_id, NULL, monetary FROM stored_scores
    UNION ALL SELECT 'audit_scores', false, customer_id, NULL, monetary FROM audit_scores
), judged AS (
    SELECT *, customer_id IS NOT NULL
              AND coalesce(max(invoice_date) OVER (PARTITION BY customer_id) >= TIMESTAMP '2023-07-01', false) AS stays,
           customer_id IS NOT NULL AND NOT stays AS erased
    FROM stores
)
SELECT store_name, count(*) FILTER (erased) AS erased_rows, count(DISTINCT customer_id) FILTER (erased) AS erased_customers,
       count(*) FILTER (holds_lines OR NOT erased) AS row_count, count(DISTINCT customer_id) FILTER (stays) AS customers,
       coalesce(sum(amount) FILTER (holds_lines OR NOT erased), 0)::DECIMAL(38, 4) AS amount,
       coalesce(sum(amount) FILTER (stays), 0)::DECIMAL(38, 4) AS identified_amount
FROM (SELECT unnest(['invoice_lines', 'invoice_feed', 'stored_scores', 'audit_scores']) AS store_name)
LEFT JOIN judged USING (store_name)
GROUP BY store_name
