SELECT CAST(load_start_dt AT TIME ZONE 'UTC' AS DATE) AS load_date, load_process, count(*) AS loads,
       CAST(sum(load_count) AS BIGINT) AS loaded_rows, count(*) FILTER (WHERE load_count = 0) AS empty_loads,
       fsum(load_checksum) AS checksum_total
FROM (SELECT DISTINCT * FROM load_ledger WHERE load_target = 'quality_bronze')
GROUP BY 1, 2
