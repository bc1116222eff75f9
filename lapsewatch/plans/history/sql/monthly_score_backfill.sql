-- Each month scored from scratch on all purchases up to its end.
WITH dated AS (
    SELECT strftime(invoice_date, '%Y-%m') AS year_month, * FROM {{purchase_lines}}
), population_lines AS (
    SELECT * FROM (SELECT DISTINCT year_month AS population FROM dated) JOIN dated ON year_month <= population
), stored_scores AS {{population_scores}}
SELECT population AS score_month, customer_id, recency, frequency, monetary, rfm_segment, segment FROM {{segment_view}}
