WITH parsed AS (
    SELECT *, coalesce(json_valid(load_metrics) AND json_type(load_metrics) = 'OBJECT', false) AS ok FROM load_ledger
)
SELECT load_start_dt, load_source, load_count, load_checksum, ok AS metrics_valid,
       CASE WHEN ok THEN TRY_CAST(json_extract_string(load_metrics, '$.count') AS BIGINT) END AS metric_count,
       CASE WHEN ok THEN TRY_CAST(json_extract_string(load_metrics, '$.sum_quality') AS DOUBLE) END AS sum_quality,
       CASE WHEN ok THEN TRY_CAST(json_extract_string(load_metrics, '$.sum_alcohol') AS DOUBLE) END AS sum_alcohol,
       CASE WHEN ok THEN TRY_CAST(json_extract_string(load_metrics, '$.sum_density') AS DOUBLE) END AS sum_density,
       CASE WHEN ok THEN TRY_CAST(json_extract_string(load_metrics, '$.sum_pH') AS DOUBLE) END AS sum_pH,
       CASE WHEN ok THEN TRY_CAST(json_extract_string(load_metrics, '$.sum_id') AS DOUBLE) END AS sum_id
FROM parsed
