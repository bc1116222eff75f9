-- Type and nulls of each raw column.
WITH filled AS (
    UNPIVOT (SELECT count(*) AS row_count, count(COLUMNS(*)) FROM invoice_lines)
    ON COLUMNS(* EXCLUDE (row_count)) INTO NAME column_name VALUE value_count
), declared(column_name, column_no, data_type) AS (
    VALUES ('invoice_no', 1, 'string'), ('stock_code', 2, 'string'), ('description', 3, 'string'),
           ('quantity', 4, 'int'), ('invoice_date', 5, 'timestamp_ntz'), ('unit_price', 6, 'decimal(18,4)'),
           ('customer_id', 7, 'bigint'), ('country', 8, 'string')
)
SELECT declared.*, row_count, row_count - value_count AS null_count,
       coalesce(null_count / nullif(row_count, 0), 0) AS null_share
FROM declared JOIN filled USING (column_name)
