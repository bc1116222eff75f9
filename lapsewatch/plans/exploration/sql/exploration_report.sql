-- The digest of the exploration of the exports' readable records.
WITH invoice_lines AS MATERIALIZED {{invoice_csv_ingest}}
SELECT 'shape' AS section, 'rows' AS item, count(*)::DECIMAL(38, 4) AS figure FROM invoice_lines
UNION ALL SELECT 'shape', 'columns', 8
UNION ALL SELECT 'nulls', column_name, null_count FROM {{column_profile}}
UNION ALL SELECT 'month', year_month, revenue FROM {{monthly_revenue}}
UNION ALL SELECT 'country', country, revenue FROM {{top_countries}}
UNION ALL SELECT 'histogram', bin_no::VARCHAR, customers FROM {{order_frequency_histogram}}
