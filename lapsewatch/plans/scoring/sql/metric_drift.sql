-- Population stability index over the stored run's deciles.
WITH observations AS (
    SELECT is_old, unnest(['recency', 'frequency', 'monetary']) AS metric, unnest([recency, frequency, monetary]) AS x
    FROM (SELECT true AS is_old, * FROM stored_scores UNION ALL BY NAME SELECT false AS is_old, * FROM {{rfm_scores}})
), deciles AS (
    SELECT metric, [v[(k * len(v) + 9) // 10] FOR k IN range(1, 10)] AS edges
    FROM (SELECT metric, list(x ORDER BY x) AS v FROM observations WHERE is_old GROUP BY 1)
), binned AS (
    SELECT metric, is_old, 1 + len([edge FOR edge IN edges IF edge < x]) AS bin_no
    FROM observations JOIN deciles USING (metric)
), counts AS (
    SELECT metric, bins.bin_no, count(*) FILTER (is_old) AS old_customers, count(*) FILTER (NOT is_old) AS new_customers
    FROM (SELECT metric, unnest(range(1, 11))::INT AS bin_no FROM deciles) AS bins
    LEFT JOIN binned USING (metric, bin_no)
    GROUP BY 1, 2
), shares AS (
    SELECT *, (old_customers + 0.5) / (sum(old_customers) OVER (PARTITION BY metric) + 5) AS p,
           (new_customers + 0.5) / (sum(new_customers) OVER (PARTITION BY metric) + 5) AS q
    FROM counts
)
SELECT * EXCLUDE (p, q), (q - p) * ln(q / p) AS stability_term,
       sum((q - p) * ln(q / p)) OVER (PARTITION BY metric) AS stability_index
FROM shares
