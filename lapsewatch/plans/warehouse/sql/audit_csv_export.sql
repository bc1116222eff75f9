-- Scores pass through the audit files unchanged.
SELECT * FROM stored_scores
