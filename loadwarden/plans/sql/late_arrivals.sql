WITH listed AS (
    SELECT path, modified_at, regexp_replace(regexp_replace(path, '^file:', ''), '^/+', '/') AS canon
    FROM landing_files WHERE lower(name) LIKE '%.csv'
), loads AS (
    SELECT url_decode(regexp_replace(regexp_replace(load_source, '^file:', ''), '^/+', '/')) AS canon,
           min(load_dt) AS first_load, count(DISTINCT load_dt) AS loads
    FROM bronze_rows WHERE load_dt IS NOT NULL GROUP BY 1
)
SELECT l.path, l.modified_at, s.first_load,
       (epoch_us(s.first_load) - epoch_us(l.modified_at)) / 3600000000.0 AS lag_hours, s.loads
FROM listed l JOIN loads s ON s.canon = l.canon
WHERE (epoch_us(s.first_load) - epoch_us(l.modified_at)) / 3600000000.0 > 24
