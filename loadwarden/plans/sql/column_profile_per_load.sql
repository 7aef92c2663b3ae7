SELECT load_dt, 'fixed_acidity' AS column_name, count(*) AS rows, count(*) FILTER (WHERE fixed_acidity IS NULL) AS nulls,
       CAST(count(*) FILTER (WHERE isnan(fixed_acidity)) AS BIGINT) AS nans, min(CASE WHEN NOT isnan(fixed_acidity::DOUBLE) THEN fixed_acidity::DOUBLE END) AS min, max(CASE WHEN NOT isnan(fixed_acidity::DOUBLE) THEN fixed_acidity::DOUBLE END) AS max, avg(CASE WHEN NOT isnan(fixed_acidity::DOUBLE) THEN fixed_acidity::DOUBLE END) AS mean
FROM bronze_rows GROUP BY load_dt
UNION ALL
SELECT load_dt, 'volatile_acidity' AS column_name, count(*) AS rows, count(*) FILTER (WHERE volatile_acidity IS NULL) AS nulls,
       CAST(count(*) FILTER (WHERE isnan(volatile_acidity)) AS BIGINT) AS nans, min(CASE WHEN NOT isnan(volatile_acidity::DOUBLE) THEN volatile_acidity::DOUBLE END) AS min, max(CASE WHEN NOT isnan(volatile_acidity::DOUBLE) THEN volatile_acidity::DOUBLE END) AS max, avg(CASE WHEN NOT isnan(volatile_acidity::DOUBLE) THEN volatile_acidity::DOUBLE END) AS mean
FROM bronze_rows GROUP BY load_dt
UNION ALL
SELECT load_dt, 'citric_acid' AS column_name, count(*) AS rows, count(*) FILTER (WHERE citric_acid IS NULL) AS nulls,
       CAST(count(*) FILTER (WHERE isnan(citric_acid)) AS BIGINT) AS nans, min(CASE WHEN NOT isnan(citric_acid::DOUBLE) THEN citric_acid::DOUBLE END) AS min, max(CASE WHEN NOT isnan(citric_acid::DOUBLE) THEN citric_acid::DOUBLE END) AS max, avg(CASE WHEN NOT isnan(citric_acid::DOUBLE) THEN citric_acid::DOUBLE END) AS mean
FROM bronze_rows GROUP BY load_dt
UNION ALL
SELECT load_dt, 'residual_sugar' AS column_name, count(*) AS rows, count(*) FILTER (WHERE residual_sugar IS NULL) AS nulls,
       CAST(count(*) FILTER (WHERE isnan(residual_sugar)) AS BIGINT) AS nans, min(CASE WHEN NOT isnan(residual_sugar::DOUBLE) THEN residual_sugar::DOUBLE END) AS min, max(CASE WHEN NOT isnan(residual_sugar::DOUBLE) THEN residual_sugar::DOUBLE END) AS max, avg(CASE WHEN NOT isnan(residual_sugar::DOUBLE) THEN residual_sugar::DOUBLE END) AS mean
FROM bronze_rows GROUP BY load_dt
UNION ALL
SELECT load_dt, 'chlorides' AS column_name, count(*) AS rows, count(*) FILTER (WHERE chlorides IS NULL) AS nulls,
       CAST(count(*) FILTER (WHERE isnan(chlorides)) AS BIGINT) AS nans, min(CASE WHEN NOT isnan(chlorides::DOUBLE) THEN chlorides::DOUBLE END) AS min, max(CASE WHEN NOT isnan(chlorides::DOUBLE) THEN chlorides::DOUBLE END) AS max, avg(CASE WHEN NOT isnan(chlorides::DOUBLE) THEN chlorides::DOUBLE END) AS mean
FROM bronze_rows GROUP BY load_dt
UNION ALL
SELECT load_dt, 'free_sulfur_dioxide' AS column_name, count(*) AS rows, count(*) FILTER (WHERE free_sulfur_dioxide IS NULL) AS nulls,
       CAST(count(*) FILTER (WHERE isnan(free_sulfur_dioxide)) AS BIGINT) AS nans, min(CASE WHEN NOT isnan(free_sulfur_dioxide::DOUBLE) THEN free_sulfur_dioxide::DOUBLE END) AS min, max(CASE WHEN NOT isnan(free_sulfur_dioxide::DOUBLE) THEN free_sulfur_dioxide::DOUBLE END) AS max, avg(CASE WHEN NOT isnan(free_sulfur_dioxide::DOUBLE) THEN free_sulfur_dioxide::DOUBLE END) AS mean
FROM bronze_rows GROUP BY load_dt
UNION ALL
SELECT load_dt, 'total_sulfur_dioxide' AS column_name, count(*) AS rows, count(*) FILTER (WHERE total_sulfur_dioxide IS NULL) AS nulls,
       CAST(count(*) FILTER (WHERE isnan(total_sulfur_dioxide)) AS BIGINT) AS nans, min(CASE WHEN NOT isnan(total_sulfur_dioxide::DOUBLE) THEN total_sulfur_dioxide::DOUBLE END) AS min, max(CASE WHEN NOT isnan(total_sulfur_dioxide::DOUBLE) THEN total_sulfur_dioxide::DOUBLE END) AS max, avg(CASE WHEN NOT isnan(total_sulfur_dioxide::DOUBLE) THEN total_sulfur_dioxide::DOUBLE END) AS mean
FROM bronze_rows GROUP BY load_dt
UNION ALL
SELECT load_dt, 'density' AS column_name, count(*) AS rows, count(*) FILTER (WHERE density IS NULL) AS nulls,
       CAST(count(*) FILTER (WHERE isnan(density)) AS BIGINT) AS nans, min(CASE WHEN NOT isnan(density::DOUBLE) THEN density::DOUBLE END) AS min, max(CASE WHEN NOT isnan(density::DOUBLE) THEN density::DOUBLE END) AS max, avg(CASE WHEN NOT isnan(density::DOUBLE) THEN density::DOUBLE END) AS mean
FROM bronze_rows GROUP BY load_dt
UNION ALL
SELECT load_dt, 'pH' AS column_name, count(*) AS rows, count(*) FILTER (WHERE pH IS NULL) AS nulls,
       CAST(count(*) FILTER (WHERE isnan(pH)) AS BIGINT) AS nans, min(CASE WHEN NOT isnan(pH::DOUBLE) THEN pH::DOUBLE END) AS min, max(CASE WHEN NOT isnan(pH::DOUBLE) THEN pH::DOUBLE END) AS max, avg(CASE WHEN NOT isnan(pH::DOUBLE) THEN pH::DOUBLE END) AS mean
FROM bronze_rows GROUP BY load_dt
UNION ALL
SELECT load_dt, 'sulphates' AS column_name, count(*) AS rows, count(*) FILTER (WHERE sulphates IS NULL) AS nulls,
       CAST(count(*) FILTER (WHERE isnan(sulphates)) AS BIGINT) AS nans, min(CASE WHEN NOT isnan(sulphates::DOUBLE) THEN sulphates::DOUBLE END) AS min, max(CASE WHEN NOT isnan(sulphates::DOUBLE) THEN sulphates::DOUBLE END) AS max, avg(CASE WHEN NOT isnan(sulphates::DOUBLE) THEN sulphates::DOUBLE END) AS mean
FROM bronze_rows GROUP BY load_dt
UNION ALL
SELECT load_dt, 'alcohol' AS column_name, count(*) AS rows, count(*) FILTER (WHERE alcohol IS NULL) AS nulls,
       CAST(count(*) FILTER (WHERE isnan(alcohol)) AS BIGINT) AS nans, min(CASE WHEN NOT isnan(alcohol::DOUBLE) THEN alcohol::DOUBLE END) AS min, max(CASE WHEN NOT isnan(alcohol::DOUBLE) THEN alcohol::DOUBLE END) AS max, avg(CASE WHEN NOT isnan(alcohol::DOUBLE) THEN alcohol::DOUBLE END) AS mean
FROM bronze_rows GROUP BY load_dt
UNION ALL
SELECT load_dt, 'quality' AS column_name, count(*) AS rows, count(*) FILTER (WHERE quality IS NULL) AS nulls,
       CAST(0 AS BIGINT) AS nans, min(CASE WHEN NOT isnan(quality::DOUBLE) THEN quality::DOUBLE END) AS min, max(CASE WHEN NOT isnan(quality::DOUBLE) THEN quality::DOUBLE END) AS max, avg(CASE WHEN NOT isnan(quality::DOUBLE) THEN quality::DOUBLE END) AS mean
FROM bronze_rows GROUP BY load_dt
