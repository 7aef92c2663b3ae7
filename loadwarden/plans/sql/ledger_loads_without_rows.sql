SELECT load_start_dt, load_source, load_count, load_checksum
FROM (SELECT DISTINCT * FROM load_ledger WHERE load_target = 'quality_bronze' AND load_count > 0) l
WHERE NOT EXISTS (SELECT 1 FROM bronze_rows b WHERE b.load_dt = l.load_start_dt)
