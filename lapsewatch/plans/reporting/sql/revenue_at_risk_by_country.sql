-- At-risk customers and revenue by the country in which each customer spent the most.
WITH homes AS (
    SELECT customer_id, country AS home_country
    FROM {{clean_invoice_lines}}
    WHERE country IS NOT NULL
    GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY sum(total_price) DESC, country) = 1
)
SELECT home_country, count(*) AS customers, sum(monetary) AS revenue, count(*) FILTER (at_risk) AS at_risk_customers,
       sum(if(at_risk, monetary, 0)) AS at_risk_revenue, at_risk_customers / customers AS at_risk_share
FROM (SELECT *, segment_priority BETWEEN 8 AND 10 AS at_risk FROM {{current_segments}})
LEFT JOIN homes USING (customer_id)
GROUP BY 1
