-- Every trading day counted afresh from all purchases up to it.
WITH visits AS MATERIALIZED (SELECT customer_id, trade_day AS visit_day, revenue FROM {{purchase_days}})
SELECT trade_day, count(*) FILTER (visit_day = trade_day) AS buyers,
       count(DISTINCT customer_id) FILTER (trade_day - visit_day < 90) AS active_90,
       count(DISTINCT customer_id) AS known_customers, known_customers - active_90 AS inactive_90,
       sum(revenue) FILTER (trade_day - visit_day < 90) AS revenue_90
FROM (SELECT DISTINCT visit_day AS trade_day FROM visits) JOIN visits ON visit_day <= trade_day
GROUP BY 1
