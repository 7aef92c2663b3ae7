WITH loads AS (
    SELECT load_source, load_dt, count(*) AS row_count,
           url_decode(regexp_replace(regexp_replace(load_source, '^file:', ''), '^/+', '/')) AS file
    FROM bronze_rows GROUP BY load_source, load_dt
), noted AS (
    SELECT DISTINCT load_start_dt, regexp_replace(regexp_replace(f, '^file:', ''), '^/+', '/') AS file
    FROM (SELECT load_start_dt, unnest(load_files) AS f FROM load_runs)
), ledger AS (
    SELECT DISTINCT load_start_dt, load_end_dt, load_count, load_source,
           regexp_replace(regexp_replace(load_source, '^file:', ''), '^/+', '/') AS named
    FROM load_ledger WHERE load_target = 'quality_bronze'
), candidates AS (
    SELECT b.load_source, b.load_dt, g.load_source AS ledger_source, g.load_end_dt, g.load_count,
           CASE WHEN g.named = b.file THEN 1
                WHEN g.named <> '' AND starts_with(b.file, regexp_replace(g.named, '/$', '') || '/') THEN 2
                WHEN EXISTS (SELECT 1 FROM noted n WHERE n.load_start_dt = b.load_dt AND n.file = b.file) THEN 3
                ELSE 4 END AS rank
    FROM loads b JOIN ledger g ON g.load_start_dt = b.load_dt
), best AS (
    SELECT * FROM candidates
    QUALIFY row_number() OVER (PARTITION BY load_source, load_dt
        ORDER BY rank, load_count DESC, load_end_dt DESC, ledger_source NULLS LAST) = 1
)
SELECT b.load_source, b.load_dt, b.row_count,
       CASE c.rank WHEN 1 THEN 'file' WHEN 2 THEN 'folder' WHEN 3 THEN 'run' WHEN 4 THEN 'time' ELSE 'none' END AS match,
       c.ledger_source, c.load_end_dt AS ledger_end_dt, c.load_count AS ledger_count
FROM loads b LEFT JOIN best c ON c.load_source = b.load_source AND c.load_dt = b.load_dt
