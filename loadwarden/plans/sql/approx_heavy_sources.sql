WITH per AS (
    SELECT url_decode(regexp_replace(regexp_replace(load_source, '^file:', ''), '^/+', '/')) AS load_source, count(*) AS est_rows
    FROM bronze_rows GROUP BY 1
)
SELECT load_source, est_rows, est_rows / (SELECT count(*) FROM bronze_rows) AS est_share
FROM per WHERE est_rows >= 0.01 * (SELECT count(*) FROM bronze_rows)
