-- Silence against each regular customer's median gap.
SELECT customer_id, count(*) AS purchase_days, median(gap) AS median_gap, max(gap)::INT AS longest_gap,
       min(today - trade_day)::INT AS silent_days, silent_days > 2 * median_gap AS overdue
FROM (
    SELECT *, trade_day - lag(trade_day) OVER (PARTITION BY customer_id ORDER BY trade_day) AS gap,
           max(trade_day) OVER () AS today
    FROM {{purchase_days}}
)
GROUP BY 1
HAVING count(*) >= 3
