-- Interpolated quintile edges; five times an edge is a whole number of ten-thousandths.
WITH sorted AS (
    SELECT metric, list(units ORDER BY units) AS v, count(*) AS n, unnest(range(6))::INT AS edge_no
    FROM {{metric_values}}
    GROUP BY 1
), edges AS (
    SELECT *, edge_no * (n - 1) // 5 + 1 AS below,
           5 * v[below] + (v[least(below + 1, n)] - v[below]) * (edge_no * (n - 1) % 5) AS fivefold
    FROM sorted
)
SELECT metric, edge_no, fivefold / 50000 AS edge_value,
       len([x FOR x IN v IF 5 * x <= fivefold]) AS customers_up_to,
       coalesce(fivefold = lag(fivefold) OVER (PARTITION BY metric ORDER BY edge_no), false) AS coincides
FROM edges
