SELECT strftime(load_dt AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S')
       || CASE WHEN microsecond(load_dt) % 1000000 <> 0
               THEN '.' || rtrim(lpad(CAST(microsecond(load_dt) % 1000000 AS VARCHAR), 6, '0'), '0') ELSE '' END
       || ' - ' || load_source || ' - ' || load_component AS load_label,
       count(*) AS row_count
FROM bronze_rows GROUP BY 1
