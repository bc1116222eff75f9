-- Labels for freshly computed scores.
WITH stored_scores AS {{rfm_scores}}
SELECT * FROM {{segment_view}}
