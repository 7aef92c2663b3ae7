WITH per_load AS (
    SELECT load_dt, max(id) AS max_id FROM bronze_rows GROUP BY load_dt
), ordered AS (
    SELECT load_dt, max_id, row_number() OVER (ORDER BY load_dt NULLS FIRST) AS k,
           sum(greatest(0, max_id + 1)) OVER (ORDER BY load_dt NULLS FIRST ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before
    FROM per_load
), offsets AS (
    SELECT load_dt,
           CASE WHEN k = 1 THEN 0
                ELSE before + least(0, (SELECT max_id FROM ordered WHERE k = 1) + 1) END AS off
    FROM ordered
)
SELECT b.load_dt, b.load_source, b.id AS old_id, CAST(b.id + o.off AS BIGINT) AS new_id
FROM bronze_rows b JOIN offsets o ON b.load_dt IS NOT DISTINCT FROM o.load_dt
