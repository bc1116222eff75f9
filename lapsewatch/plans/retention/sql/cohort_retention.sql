-- Activity of each first-purchase cohort by months since.
WITH dated AS (
    SELECT *, date_trunc('month', min(trade_day) OVER (PARTITION BY customer_id)) AS cohort FROM {{purchase_days}}
), sizes AS (
    SELECT cohort, count(DISTINCT customer_id) AS cohort_size FROM dated GROUP BY 1
)
SELECT strftime(cohort, '%Y-%m') AS cohort_month, date_diff('month', cohort, trade_day)::INT AS months_since,
       cohort_size, count(DISTINCT customer_id) AS active_customers, active_customers / cohort_size AS retention,
       sum(revenue) AS revenue
FROM dated JOIN sizes USING (cohort)
GROUP BY 1, 2, 3
