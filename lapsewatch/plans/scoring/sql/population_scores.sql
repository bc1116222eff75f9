-- Scores by full ranking, within each population of the clean lines that the caller names population_lines.
WITH totals AS (
    SELECT population, customer_id, epoch_us(max(invoice_date)) AS last_at,
           count(DISTINCT invoice_no) AS frequency, sum(total_price) AS revenue
    FROM population_lines
    GROUP BY 1, 2
    HAVING last_at IS NOT NULL
), ranked AS (
    SELECT *, count(*) OVER everyone AS n,
           1 + (max(last_at) OVER everyone - last_at) // 86400000000 AS recency,
           row_number() OVER (everyone ORDER BY frequency, customer_id) AS frequency_rank,
           row_number() OVER (everyone ORDER BY revenue, customer_id) AS revenue_rank
    FROM totals
    WINDOW everyone AS (PARTITION BY population)
), recency_edges AS (
    SELECT population, [v[k * (len(v) - 1) // 5 + 1] FOR k IN [1, 2, 3, 4]] AS edges
    FROM (SELECT population, list(recency ORDER BY recency) AS v FROM ranked GROUP BY 1)
), digits AS (
    SELECT population, customer_id, recency, frequency,
           if(revenue % 0.02 = 0.005, revenue - 0.005, round(revenue, 2))::DECIMAL(18, 2) AS monetary,
           (5 - len([edge FOR edge IN edges IF edge < recency]))::INT AS r_score,
           greatest(1, ceil(5 * (frequency_rank - 1) / greatest(n - 1, 1)))::INT AS f_score,
           greatest(1, ceil(5 * (revenue_rank - 1) / greatest(n - 1, 1)))::INT AS m_score
    FROM ranked JOIN recency_edges USING (population)
)
SELECT *, r_score + f_score + m_score AS rfm_score, concat(r_score, f_score, m_score) AS rfm_segment
FROM digits
