-- Rows of the audit copy that break each constraint.
WITH counts AS (
    SELECT count(*) - count(COLUMNS(*)) AS 'null_\0',
           count(customer_id) - count(DISTINCT customer_id) AS duplicate_customer,
           count(*) FILTER (r_score < 1 OR r_score > 5) AS range_r_score,
           count(*) FILTER (f_score < 1 OR f_score > 5) AS range_f_score,
           count(*) FILTER (m_score < 1 OR m_score > 5) AS range_m_score,
           count(*) FILTER (rfm_score < 3 OR rfm_score > 15) AS range_rfm_score,
           count(*) FILTER (rfm_score <> r_score::BIGINT + f_score + m_score) AS sum_mismatch,
           count(*) FILTER (rfm_segment <> r_score::VARCHAR || f_score || m_score) AS code_mismatch
    FROM audit_scores
)
SELECT *, violations = 0 AS passed FROM (UNPIVOT counts ON COLUMNS(*) INTO NAME check_name VALUE violations)
