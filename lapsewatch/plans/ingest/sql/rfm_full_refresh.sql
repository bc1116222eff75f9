-- Scores of the exports' readable records.
WITH invoice_lines AS {{invoice_csv_ingest}}
SELECT * FROM {{rfm_scores}}
