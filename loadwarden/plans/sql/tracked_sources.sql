SELECT regexp_replace(regexp_replace(load_source, '^file:', ''), '^/+', '/') AS load_source,
       count(*) AS ledger_rows, min(load_start_dt) AS first_load, max(load_start_dt) AS last_load
FROM load_ledger GROUP BY 1
