WITH per_load AS (
    SELECT url_decode(regexp_replace(regexp_replace(load_source, '^file:', ''), '^/+', '/')) AS source_path,
           load_dt, count(*) AS row_count, CAST(sum(quality) AS BIGINT) AS quality_sum
    FROM bronze_rows WHERE load_dt IS NOT NULL GROUP BY 1, 2
), w AS (
    SELECT *, count(*) OVER (PARTITION BY source_path) AS loads,
           lag(load_dt) OVER (PARTITION BY source_path ORDER BY load_dt) AS prev_load_dt,
           lag(row_count) OVER (PARTITION BY source_path ORDER BY load_dt) AS prev_rows,
           lag(quality_sum) OVER (PARTITION BY source_path ORDER BY load_dt) AS prev_sum
    FROM per_load WHERE source_path <> ''
)
SELECT source_path, load_dt, row_count, quality_sum, prev_load_dt,
       row_count - prev_rows AS row_delta, quality_sum - prev_sum AS quality_delta
FROM w WHERE loads >= 2
