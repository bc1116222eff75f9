-- Fifty equal bins of the order counts up to fifty.
WITH kept AS (
    SELECT order_count AS x FROM {{orders_per_customer}} WHERE order_count <= 50
), bins AS (
    SELECT min(x) - if(min(x) = max(x), 0.5, 0) AS lo, max(x) + if(min(x) = max(x), 0.5, 0) AS hi,
           unnest(range(50))::INT AS bin_no
    FROM kept
    HAVING count(*) > 0
)
SELECT bin_no, lo + bin_no * (hi - lo) / 50 AS bin_low, lo + (bin_no + 1) * (hi - lo) / 50 AS bin_high,
       (SELECT count(*) FROM kept WHERE least(49, floor(50 * (x - lo) / (hi - lo))) = bin_no) AS customers
FROM bins
