-- The ten countries with the most revenue, labelled in thousands rounded half to even.
SELECT country, (row_number() OVER (ORDER BY revenue DESC, country))::INT AS place, revenue,
       '£' || (floor(revenue + if(revenue % 2000 = 500, 0, 500))::HUGEINT // 1000) || 'K' AS revenue_label
FROM (SELECT country, sum(total_price) AS revenue FROM {{sales_lines}} GROUP BY 1)
WHERE country IS NOT NULL
QUALIFY place <= 10
