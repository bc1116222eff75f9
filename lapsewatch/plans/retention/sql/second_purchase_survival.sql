-- Kaplan-Meier estimate of the wait for a second purchase day.
WITH customers AS (
    SELECT list(trade_day ORDER BY trade_day) AS visits, max(max(trade_day)) OVER () AS today
    FROM {{purchase_days}}
    GROUP BY customer_id
), waits AS (
    SELECT (coalesce(visits[2], today) - visits[1])::INT AS wait_days,
           (sum(count(*)) OVER (ORDER BY wait_days DESC))::BIGINT AS waiting,
           count(visits[2]) AS returned, count(*) - returned AS censored
    FROM customers
    GROUP BY wait_days
)
SELECT *, product(1 - returned / waiting) OVER (ORDER BY wait_days) AS not_back_share FROM waits
