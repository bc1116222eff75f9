-- Segments of 90 days before the latest purchase, against what their customers did afterwards.
WITH marked AS MATERIALIZED (
    SELECT *, invoice_date > max(invoice_date) OVER () - INTERVAL 90 DAY AS is_later FROM {{purchase_lines}}
), earlier_segments AS (
    WITH invoice_lines AS (SELECT * EXCLUDE (total_price) FROM marked WHERE NOT is_later)
    SELECT * FROM {{current_segments}}
), afterwards AS (
    SELECT customer_id, sum(total_price) AS spent FROM marked WHERE is_later GROUP BY 1
)
SELECT segment, count(*) AS customers, count(*) - count(spent) AS lapsed, lapsed / customers AS lapse_rate,
       lapse_rate / nullif(sum(lapsed) OVER () / sum(customers) OVER (), 0) AS lift,
       coalesce(sum(spent), 0) AS later_revenue
FROM earlier_segments LEFT JOIN afterwards USING (customer_id)
GROUP BY 1
