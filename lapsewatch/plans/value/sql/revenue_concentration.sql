-- Customers by descending revenue, with cumulative share and ABC class.
SELECT * EXCLUDE (overall), cumulative_revenue / overall AS cumulative_share,
       CASE WHEN cumulative_revenue - monetary < 0.80 * overall THEN 'A'
            WHEN cumulative_revenue - monetary < 0.95 * overall THEN 'B' ELSE 'C' END AS value_class
FROM (
    SELECT customer_id, monetary, row_number() OVER largest_first AS place,
           sum(monetary) OVER largest_first AS cumulative_revenue, sum(monetary) OVER () AS overall
    FROM {{customer_metrics}}
    WINDOW largest_first AS (ORDER BY monetary DESC, customer_id)
)
