-- The 125 valid score combinations.
SELECT (i // 25 + 1)::INT AS r_score, (i // 5 % 5 + 1)::INT AS f_score, (i % 5 + 1)::INT AS m_score
FROM range(125) AS combinations(i)
