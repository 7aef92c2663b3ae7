WITH listed AS (
    SELECT regexp_replace(regexp_replace(path, '^file:', ''), '^/+', '/') AS canon, size
    FROM landing_files WHERE lower(name) LIKE '%.csv'
), per_source AS (
    SELECT url_decode(regexp_replace(regexp_replace(load_source, '^file:', ''), '^/+', '/')) AS canon, count(*) AS n
    FROM bronze_rows GROUP BY 1
), per_file AS (
    SELECT l.canon, l.size, sum(p.n) AS n FROM listed l LEFT JOIN per_source p ON p.canon = l.canon GROUP BY l.canon, l.size
), tracked AS (
    SELECT DISTINCT regexp_replace(regexp_replace(load_source, '^file:', ''), '^/+', '/') AS canon
    FROM load_ledger WHERE load_target = 'quality_bronze' AND load_source IS NOT NULL
)
SELECT regexp_extract(f.canon, '^(.*)/', 1) AS folder,
       count(*) AS files,
       count(f.n) AS loaded_files,
       count(t.canon) AS tracked_files,
       CAST(coalesce(sum(f.n), 0) AS BIGINT) AS bronze_rows,
       CAST(coalesce(sum(f.size), 0) AS BIGINT) AS listed_bytes
FROM per_file f LEFT JOIN tracked t ON t.canon = f.canon
GROUP BY 1
