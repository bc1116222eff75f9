-- All lines; those of the history have no line id and no posting time.
SELECT * FROM invoice_lines UNION ALL BY NAME SELECT * FROM {{feed_lines}}
