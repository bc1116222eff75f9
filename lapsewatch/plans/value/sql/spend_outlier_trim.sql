-- Repeated five-sigma trimming: each limit comes from the customers within the one before.
WITH RECURSIVE spend AS MATERIALIZED (
    SELECT customer_id, monetary FROM {{customer_metrics}}
), limits(step, spend_limit) AS (
    SELECT 0, 'infinity'::DOUBLE
    UNION ALL
    SELECT step + 1,
           (SELECT avg(monetary) + 5 * nullif(stddev_samp(monetary), 0) FROM spend WHERE monetary <= spend_limit)
    FROM limits
    WHERE step < 50
)
SELECT customer_id, monetary, min(step) AS removed_in_round, arg_min(spend_limit, step) AS spend_limit
FROM spend LEFT JOIN limits ON monetary > spend_limit
GROUP BY 1, 2
