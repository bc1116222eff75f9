-- Every archived record after the header, split and typed without a CSV reader, with its fault if it has one.
WITH decoded AS (
    SELECT *, coalesce(array_to_string(
        [chr(('0x' || byte)::INT) FOR byte IN regexp_extract_all(hex(raw_line), '..')], ''), '') AS line
    FROM invoice_export
    WHERE line_no <> 1
), split AS (
    SELECT *, [
        if(field LIKE '"%', replace(regexp_extract(field, '^"((?:[^"]|"")*)', 1), '""', '"'), field)
        FOR field IN regexp_extract_all(',' || line, ',("(?:[^"]|"")*"?|[^,]*)', 1)
    ] AS fields
    FROM decoded
), texts AS (
    SELECT *, [if(field IN ('', 'NA', 'N/A', 'NULL', 'null', 'NaN', 'nan'), NULL, field) FOR field IN fields] AS f
    FROM split
), typed AS (
    SELECT record_id, file_name, line_no, f, f[1] AS invoice_no, f[2] AS stock_code, f[3] AS description,
           if(f[4] SIMILAR TO '[+-]?[0-9]+', try_cast(f[4] AS INT), NULL) AS quantity,
           if(f[5] SIMILAR TO '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}' AND f[5] NOT LIKE '%/0000 %',
              try_strptime(f[5], '%m/%d/%Y %H:%M'), NULL) AS invoice_date,
           if(f[6] SIMILAR TO '[+-]?[0-9]+(\.[0-9]+)?', try_cast(f[6] AS DECIMAL(18, 4)), NULL) AS unit_price,
           if(f[7] SIMILAR TO '[+-]?[0-9]+(\.[0-9]+)?',
              try_cast(split_part(f[7], '.', 1) AS BIGINT), NULL) AS customer_id,
           f[8] AS country
    FROM texts
)
SELECT * EXCLUDE (f),
       CASE WHEN len(f) <> 8 THEN 'field_count'
            WHEN f[4] IS NOT NULL AND quantity IS NULL THEN 'quantity'
            WHEN f[5] IS NOT NULL AND invoice_date IS NULL THEN 'invoice_date'
            WHEN f[6] IS NOT NULL AND unit_price IS NULL THEN 'unit_price'
            WHEN f[7] IS NOT NULL AND customer_id IS NULL THEN 'customer_id' END AS reason
FROM typed
