-- Gross revenue against returns. A total rounds up to a tier's floor from half a penny below it.
WITH movements AS (
    SELECT customer_id, total_price AS bought, 0 AS returned FROM {{clean_invoice_lines}}
    UNION ALL
    SELECT customer_id, 0, -unit_price::DECIMAL(38, 4) * quantity
    FROM invoice_lines
    WHERE customer_id IS NOT NULL AND quantity < 0 AND unit_price > 0
)
SELECT customer_id, sum(bought) AS gross_revenue, sum(returned) AS returned_value,
       gross_revenue - returned_value AS net_revenue, returned_value / nullif(gross_revenue, 0) AS return_rate,
       if(gross_revenue < 999.995, 'Low Value', if(gross_revenue < 4999.995, 'Mid Value', 'High Value')) AS gross_tier,
       if(net_revenue < 999.995, 'Low Value', if(net_revenue < 4999.995, 'Mid Value', 'High Value')) AS net_tier
FROM movements
GROUP BY 1
