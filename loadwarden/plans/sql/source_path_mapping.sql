WITH spellings AS (
    SELECT DISTINCT 'bronze' AS origin, load_source AS spelling,
           url_decode(regexp_replace(regexp_replace(load_source, '^file:', ''), '^/+', '/')) AS canonical_path
    FROM bronze_rows WHERE load_source IS NOT NULL
    UNION ALL
    SELECT DISTINCT 'ledger', load_source, regexp_replace(regexp_replace(load_source, '^file:', ''), '^/+', '/')
    FROM load_ledger WHERE load_source IS NOT NULL
), listed AS (
    SELECT DISTINCT regexp_replace(regexp_replace(path, '^file:', ''), '^/+', '/') AS canon FROM landing_files
)
SELECT s.origin, s.spelling, s.canonical_path, l.canon IS NOT NULL AS listed
FROM spellings s LEFT JOIN listed l ON l.canon = s.canonical_path
