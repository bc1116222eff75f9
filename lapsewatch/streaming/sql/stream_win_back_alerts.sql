-- Feed purchases of at-risk and lost customers after the end of the history.
WITH later AS (
    WITH invoice_lines AS {{feed_lines}} SELECT * FROM {{purchase_lines}}
)
SELECT customer_id, segment, monetary AS past_monetary, min(invoice_date) AS returned_at,
       sum(total_price) AS recovered_revenue
FROM {{current_segments}} JOIN later USING (customer_id)
WHERE segment_priority BETWEEN 8 AND 11 AND invoice_date > (SELECT max(invoice_date) FROM {{purchase_lines}})
GROUP BY 1, 2, 3
