WITH listed AS (
    SELECT path, name, regexp_replace(regexp_replace(path, '^file:', ''), '^/+', '/') AS canon
    FROM landing_files WHERE lower(name) LIKE '%.csv'
), entries AS (
    SELECT regexp_replace(regexp_replace(load_source, '^file:', ''), '^/+', '/') AS src, load_start_dt
    FROM load_ledger WHERE load_target = 'quality_bronze' AND load_source IS NOT NULL
), file_loads AS (
    SELECT DISTINCT url_decode(regexp_replace(regexp_replace(load_source, '^file:', ''), '^/+', '/')) AS canon, load_dt
    FROM bronze_rows WHERE load_dt IS NOT NULL
), tracked AS (
    SELECT src AS canon FROM entries
    UNION
    SELECT f.canon FROM file_loads f JOIN entries e
      ON e.src = regexp_extract(f.canon, '^(.*)/', 1) AND e.load_start_dt = f.load_dt
)
SELECT l.path, l.name FROM listed l
WHERE NOT EXISTS (SELECT 1 FROM tracked t WHERE t.canon = l.canon)
