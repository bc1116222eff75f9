-- Lapsed top customers with the product they spent the most on.
WITH favourites AS (
    SELECT customer_id, stock_code
    FROM {{clean_invoice_lines}}
    WHERE stock_code IS NOT NULL
    GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY sum(total_price) DESC, stock_code) = 1
)
SELECT customer_id, row_number() OVER (ORDER BY monetary DESC, customer_id) AS place, recency, frequency, monetary,
       stock_code AS favourite_stock_code, 'VIP Win-Back Offer' AS recommended_action
FROM {{rfm_scores}} LEFT JOIN favourites USING (customer_id)
WHERE r_score < 3 AND least(f_score, m_score) > 3
