WITH per AS (
    SELECT regexp_extract(url_decode(regexp_replace(regexp_replace(load_source, '^file:', ''), '^/+', '/')), '^(.*)/', 1) AS feed_folder,
           quality, count(*) AS rows
    FROM bronze_rows GROUP BY 1, 2
)
SELECT feed_folder, quality, rows, rows / sum(rows) OVER (PARTITION BY feed_folder) AS share FROM per
