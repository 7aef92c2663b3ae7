WITH listed AS (
    SELECT path, regexp_replace(regexp_replace(path, '^file:', ''), '^/+', '/') AS canon
    FROM landing_files WHERE lower(name) LIKE '%.csv'
), rows AS (
    SELECT url_decode(regexp_replace(regexp_replace(load_source, '^file:', ''), '^/+', '/')) AS canon,
           load_dt, id, quality
    FROM bronze_rows
)
SELECT l.path AS source_file, r.load_dt, r.id, r.quality
FROM listed l LEFT JOIN rows r ON l.canon = r.canon
