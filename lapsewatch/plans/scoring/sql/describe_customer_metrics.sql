-- Summary statistics. Each is written as a fraction of pennies, then rounded half to even.
WITH sorted AS (
    SELECT metric, list(units ORDER BY units) AS v, count(*) AS n, sum(units) AS total,
           round(stddev_samp(units) * 1e5)::HUGEINT AS deviation
    FROM {{metric_values}}
    GROUP BY 1
), fractions AS (
    SELECT metric, n, [[total, 100 * n], [deviation, 10000000]] || [
        [v[q * (n - 1) // 4 + 1] * (4 - q * (n - 1) % 4) + v[(q * (n - 1) + 3) // 4 + 1] * (q * (n - 1) % 4), 400]
        FOR q IN range(5)
    ] AS parts
    FROM sorted
), rounded AS (
    SELECT metric, n, [
        (p[1] // p[2] + (2 * (p[1] % p[2]) + p[1] // p[2] % 2 > p[2])::INT)::DECIMAL(36, 0) * 0.01 FOR p IN parts
    ]::DECIMAL(18, 2)[] AS s
    FROM fractions
)
SELECT metric, coalesce(n, 0) AS customers, s[1] AS mean_value, s[2] AS std_value, s[3] AS min_value,
       s[4] AS p25, s[5] AS p50, s[6] AS p75, s[7] AS max_value
FROM (VALUES ('recency'), ('frequency'), ('monetary')) AS metrics(metric)
LEFT JOIN rounded USING (metric)
