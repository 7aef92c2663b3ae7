SELECT 'landing_files' AS table_name, count(*) AS row_count FROM landing_files
UNION ALL SELECT 'landing_lines', count(*) FROM landing_lines
UNION ALL SELECT 'bronze_rows', count(*) FROM bronze_rows
UNION ALL SELECT 'load_ledger', count(*) FROM load_ledger
