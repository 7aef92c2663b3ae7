SELECT b.load_dt, list_sort(list(DISTINCT b.load_source)) AS sources, count(*) AS row_count,
       min(b.load_component) AS load_component
FROM bronze_rows b
WHERE b.load_dt IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM load_ledger l WHERE l.load_target = 'quality_bronze' AND l.load_start_dt = b.load_dt)
GROUP BY b.load_dt
