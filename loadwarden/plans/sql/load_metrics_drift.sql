WITH rec AS (
    SELECT load_start_dt AS load_dt, load_metrics
    FROM (SELECT DISTINCT * FROM load_ledger WHERE load_target = 'quality_bronze')
), long AS (
SELECT r.load_dt, 'fixed_acidity' AS column_name,
       TRY_CAST(json_extract_string(r.load_metrics, '$.sum_fixed_acidity') AS DOUBLE) AS recorded_sum,
       (SELECT fsum(fixed_acidity) FROM bronze_rows b WHERE b.load_dt = r.load_dt) AS actual_sum
FROM rec r
UNION ALL
SELECT r.load_dt, 'volatile_acidity' AS column_name,
       TRY_CAST(json_extract_string(r.load_metrics, '$.sum_volatile_acidity') AS DOUBLE) AS recorded_sum,
       (SELECT fsum(volatile_acidity) FROM bronze_rows b WHERE b.load_dt = r.load_dt) AS actual_sum
FROM rec r
UNION ALL
SELECT r.load_dt, 'citric_acid' AS column_name,
       TRY_CAST(json_extract_string(r.load_metrics, '$.sum_citric_acid') AS DOUBLE) AS recorded_sum,
       (SELECT fsum(citric_acid) FROM bronze_rows b WHERE b.load_dt = r.load_dt) AS actual_sum
FROM rec r
UNION ALL
SELECT r.load_dt, 'residual_sugar' AS column_name,
       TRY_CAST(json_extract_string(r.load_metrics, '$.sum_residual_sugar') AS DOUBLE) AS recorded_sum,
       (SELECT fsum(residual_sugar) FROM bronze_rows b WHERE b.load_dt = r.load_dt) AS actual_sum
FROM rec r
UNION ALL
SELECT r.load_dt, 'chlorides' AS column_name,
       TRY_CAST(json_extract_string(r.load_metrics, '$.sum_chlorides') AS DOUBLE) AS recorded_sum,
       (SELECT fsum(chlorides) FROM bronze_rows b WHERE b.load_dt = r.load_dt) AS actual_sum
FROM rec r
UNION ALL
SELECT r.load_dt, 'free_sulfur_dioxide' AS column_name,
       TRY_CAST(json_extract_string(r.load_metrics, '$.sum_free_sulfur_dioxide') AS DOUBLE) AS recorded_sum,
       (SELECT fsum(free_sulfur_dioxide) FROM bronze_rows b WHERE b.load_dt = r.load_dt) AS actual_sum
FROM rec r
UNION ALL
SELECT r.load_dt, 'total_sulfur_dioxide' AS column_name,
       TRY_CAST(json_extract_string(r.load_metrics, '$.sum_total_sulfur_dioxide') AS DOUBLE) AS recorded_sum,
       (SELECT fsum(total_sulfur_dioxide) FROM bronze_rows b WHERE b.load_dt = r.load_dt) AS actual_sum
FROM rec r
UNION ALL
SELECT r.load_dt, 'density' AS column_name,
       TRY_CAST(json_extract_string(r.load_metrics, '$.sum_density') AS DOUBLE) AS recorded_sum,
       (SELECT fsum(density) FROM bronze_rows b WHERE b.load_dt = r.load_dt) AS actual_sum
FROM rec r
UNION ALL
SELECT r.load_dt, 'pH' AS column_name,
       TRY_CAST(json_extract_string(r.load_metrics, '$.sum_pH') AS DOUBLE) AS recorded_sum,
       (SELECT fsum(pH) FROM bronze_rows b WHERE b.load_dt = r.load_dt) AS actual_sum
FROM rec r
UNION ALL
SELECT r.load_dt, 'sulphates' AS column_name,
       TRY_CAST(json_extract_string(r.load_metrics, '$.sum_sulphates') AS DOUBLE) AS recorded_sum,
       (SELECT fsum(sulphates) FROM bronze_rows b WHERE b.load_dt = r.load_dt) AS actual_sum
FROM rec r
UNION ALL
SELECT r.load_dt, 'alcohol' AS column_name,
       TRY_CAST(json_extract_string(r.load_metrics, '$.sum_alcohol') AS DOUBLE) AS recorded_sum,
       (SELECT fsum(alcohol) FROM bronze_rows b WHERE b.load_dt = r.load_dt) AS actual_sum
FROM rec r
UNION ALL
SELECT r.load_dt, 'quality' AS column_name,
       TRY_CAST(json_extract_string(r.load_metrics, '$.sum_quality') AS DOUBLE) AS recorded_sum,
       (SELECT CAST(sum(quality) AS DOUBLE) FROM bronze_rows b WHERE b.load_dt = r.load_dt) AS actual_sum
FROM rec r
)
SELECT load_dt, column_name, recorded_sum, actual_sum,
       coalesce(recorded_sum IS NOT DISTINCT FROM actual_sum
                OR (isnan(recorded_sum) AND isnan(actual_sum))
                -- fsum adds binary fractions, so its last digits are off
                OR (NOT isnan(recorded_sum) AND abs(recorded_sum - actual_sum) <= 1e-12 * abs(recorded_sum)), false) AS matches
FROM long
