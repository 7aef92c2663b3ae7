WITH reads AS (
    SELECT DISTINCT run_id, load_start_dt, regexp_replace(regexp_replace(f, '^file:', ''), '^/+', '/') AS file
    FROM (SELECT run_id, load_start_dt, unnest(load_files) AS f FROM load_runs) WHERE f IS NOT NULL
), rows AS (
    SELECT url_decode(regexp_replace(regexp_replace(load_source, '^file:', ''), '^/+', '/')) AS file, load_dt FROM bronze_rows
), listed AS (
    SELECT path, regexp_replace(regexp_replace(path, '^file:', ''), '^/+', '/') AS file
    FROM landing_files WHERE lower(name) LIKE '%.csv'
), counted AS (
    SELECT l.path,
           (SELECT count(*) FROM reads r WHERE r.file = l.file) AS runs,
           (SELECT max(load_start_dt) FROM reads r WHERE r.file = l.file) AS last_run_dt,
           (SELECT count(*) FROM reads r WHERE r.file = l.file AND (r.file, r.load_start_dt) NOT IN
               (SELECT (file, load_dt) FROM rows WHERE load_dt IS NOT NULL)) AS runs_without_rows,
           (SELECT count(*) FROM rows b WHERE b.file = l.file) AS row_count
    FROM listed l
)
SELECT *, CASE WHEN runs = 0 AND row_count = 0 THEN 'never_read' WHEN runs = 0 THEN 'unrecorded'
               WHEN row_count = 0 THEN 'no_rows' WHEN runs_without_rows > 0 THEN 'incomplete' ELSE 'loaded' END AS status
FROM counted
