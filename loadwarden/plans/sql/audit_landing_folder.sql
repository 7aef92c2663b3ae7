WITH listed AS (
    SELECT path, name, regexp_replace(regexp_replace(path, '^file:', ''), '^/+', '/') AS canon
    FROM landing_files WHERE lower(name) LIKE '%.csv'
), counted AS (
    SELECT url_decode(regexp_replace(regexp_replace(load_source, '^file:', ''), '^/+', '/')) AS canon
    FROM bronze_rows WHERE quality IS NOT NULL
)
SELECT l.path, l.name FROM listed l
WHERE NOT EXISTS (SELECT 1 FROM counted c WHERE c.canon = l.canon)
