-- uses: planted_rows
SELECT issue_code, severity, table_name, row_identifier FROM planted_rows
