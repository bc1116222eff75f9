-- Each month's buyers set against those of the month before.
WITH active AS (
    SELECT customer_id, date_trunc('month', trade_day) AS period, sum(revenue) AS spent,
           period = min(period) OVER (PARTITION BY customer_id) AS is_new
    FROM {{purchase_days}}
    GROUP BY 1, 2
), paired AS (
    SELECT * FROM active
    FULL JOIN (SELECT customer_id, period + INTERVAL 1 MONTH AS period, spent AS spent_before FROM active)
    USING (customer_id, period)
)
SELECT strftime(period, '%Y-%m') AS year_month, count(spent) AS active_customers,
       count(*) FILTER (is_new) AS new_customers, count(spent + spent_before) AS retained,
       count(*) FILTER (NOT is_new AND spent_before IS NULL) AS reactivated,
       count(spent_before) FILTER (spent IS NULL) AS dropped,
       coalesce(sum(spent_before) FILTER (spent IS NULL), 0) AS dropped_revenue
FROM (SELECT unnest(generate_series(min(period), max(period), INTERVAL 1 MONTH)) AS period FROM active)
LEFT JOIN paired USING (period)
GROUP BY 1
