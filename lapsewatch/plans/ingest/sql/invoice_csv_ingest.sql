-- The readable records as invoice lines.
SELECT * EXCLUDE (record_id, file_name, line_no, reason) FROM {{parsed_export}} WHERE reason IS NULL
