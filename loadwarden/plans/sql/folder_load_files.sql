WITH entries AS (
    SELECT DISTINCT regexp_replace(regexp_replace(load_source, '^file:', ''), '^/+', '/') AS folder, load_start_dt AS started
    FROM load_ledger WHERE load_target = 'quality_bronze' AND load_source IS NOT NULL
), per_file AS (
    SELECT url_decode(regexp_replace(regexp_replace(load_source, '^file:', ''), '^/+', '/')) AS source_path, load_dt, count(*) AS row_count
    FROM bronze_rows WHERE load_dt IS NOT NULL GROUP BY 1, 2
)
SELECT e.started AS load_start_dt, e.folder, p.source_path, p.row_count
FROM per_file p JOIN entries e ON e.folder = regexp_extract(p.source_path, '^(.*)/', 1) AND e.started = p.load_dt
