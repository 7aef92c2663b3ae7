WITH per_load AS (
    SELECT url_decode(regexp_replace(regexp_replace(load_source, '^file:', ''), '^/+', '/')) AS source_path,
           load_dt, count(*) AS row_count
    FROM bronze_rows WHERE load_dt IS NOT NULL GROUP BY 1, 2
), ranked AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY source_path ORDER BY load_dt) AS INTEGER) AS load_rank,
           count(*) OVER (PARTITION BY source_path) AS loads
    FROM per_load WHERE source_path <> ''
)
SELECT source_path, load_dt, row_count, load_rank, loads FROM ranked WHERE loads >= 2
