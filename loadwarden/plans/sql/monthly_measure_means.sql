SELECT CAST(date_trunc('month', load_dt AT TIME ZONE 'UTC') AS DATE) AS month, regexp_extract(url_decode(regexp_replace(regexp_replace(load_source, '^file:', ''), '^/+', '/')), '^(.*)/', 1) AS feed_folder,
       'fixed_acidity' AS column_name, count(CASE WHEN NOT isnan(fixed_acidity::DOUBLE) THEN fixed_acidity::DOUBLE END) AS values, avg(CASE WHEN NOT isnan(fixed_acidity::DOUBLE) THEN fixed_acidity::DOUBLE END) AS mean
FROM bronze_rows WHERE load_dt IS NOT NULL GROUP BY 1, 2
UNION ALL
SELECT CAST(date_trunc('month', load_dt AT TIME ZONE 'UTC') AS DATE) AS month, regexp_extract(url_decode(regexp_replace(regexp_replace(load_source, '^file:', ''), '^/+', '/')), '^(.*)/', 1) AS feed_folder,
       'volatile_acidity' AS column_name, count(CASE WHEN NOT isnan(volatile_acidity::DOUBLE) THEN volatile_acidity::DOUBLE END) AS values, avg(CASE WHEN NOT isnan(volatile_acidity::DOUBLE) THEN volatile_acidity::DOUBLE END) AS mean
FROM bronze_rows WHERE load_dt IS NOT NULL GROUP BY 1, 2
UNION ALL
SELECT CAST(date_trunc('month', load_dt AT TIME ZONE 'UTC') AS DATE) AS month, regexp_extract(url_decode(regexp_replace(regexp_replace(load_source, '^file:', ''), '^/+', '/')), '^(.*)/', 1) AS feed_folder,
       'citric_acid' AS column_name, count(CASE WHEN NOT isnan(citric_acid::DOUBLE) THEN citric_acid::DOUBLE END) AS values, avg(CASE WHEN NOT isnan(citric_acid::DOUBLE) THEN citric_acid::DOUBLE END) AS mean
FROM bronze_rows WHERE load_dt IS NOT NULL GROUP BY 1, 2
UNION ALL
SELECT CAST(date_trunc('month', load_dt AT TIME ZONE 'UTC') AS DATE) AS month, regexp_extract(url_decode(regexp_replace(regexp_replace(load_source, '^file:', ''), '^/+', '/')), '^(.*)/', 1) AS feed_folder,
       'residual_sugar' AS column_name, count(CASE WHEN NOT isnan(residual_sugar::DOUBLE) THEN residual_sugar::DOUBLE END) AS values, avg(CASE WHEN NOT isnan(residual_sugar::DOUBLE) THEN residual_sugar::DOUBLE END) AS mean
FROM bronze_rows WHERE load_dt IS NOT NULL GROUP BY 1, 2
UNION ALL
SELECT CAST(date_trunc('month', load_dt AT TIME ZONE 'UTC') AS DATE) AS month, regexp_extract(url_decode(regexp_replace(regexp_replace(load_source, '^file:', ''), '^/+', '/')), '^(.*)/', 1) AS feed_folder,
       'chlorides' AS column_name, count(CASE WHEN NOT isnan(chlorides::DOUBLE) THEN chlorides::DOUBLE END) AS values, avg(CASE WHEN NOT isnan(chlorides::DOUBLE) THEN chlorides::DOUBLE END) AS mean
FROM bronze_rows WHERE load_dt IS NOT NULL GROUP BY 1, 2
UNION ALL
SELECT CAST(date_trunc('month', load_dt AT TIME ZONE 'UTC') AS DATE) AS month, regexp_extract(url_decode(regexp_replace(regexp_replace(load_source, '^file:', ''), '^/+', '/')), '^(.*)/', 1) AS feed_folder,
       'free_sulfur_dioxide' AS column_name, count(CASE WHEN NOT isnan(free_sulfur_dioxide::DOUBLE) THEN free_sulfur_dioxide::DOUBLE END) AS values, avg(CASE WHEN NOT isnan(free_sulfur_dioxide::DOUBLE) THEN free_sulfur_dioxide::DOUBLE END) AS mean
FROM bronze_rows WHERE load_dt IS NOT NULL GROUP BY 1, 2
UNION ALL
SELECT CAST(date_trunc('month', load_dt AT TIME ZONE 'UTC') AS DATE) AS month, regexp_extract(url_decode(regexp_replace(regexp_replace(load_source, '^file:', ''), '^/+', '/')), '^(.*)/', 1) AS feed_folder,
       'total_sulfur_dioxide' AS column_name, count(CASE WHEN NOT isnan(total_sulfur_dioxide::DOUBLE) THEN total_sulfur_dioxide::DOUBLE END) AS values, avg(CASE WHEN NOT isnan(total_sulfur_dioxide::DOUBLE) THEN total_sulfur_dioxide::DOUBLE END) AS mean
FROM bronze_rows WHERE load_dt IS NOT NULL GROUP BY 1, 2
UNION ALL
SELECT CAST(date_trunc('month', load_dt AT TIME ZONE 'UTC') AS DATE) AS month, regexp_extract(url_decode(regexp_replace(regexp_replace(load_source, '^file:', ''), '^/+', '/')), '^(.*)/', 1) AS feed_folder,
       'density' AS column_name, count(CASE WHEN NOT isnan(density::DOUBLE) THEN density::DOUBLE END) AS values, avg(CASE WHEN NOT isnan(density::DOUBLE) THEN density::DOUBLE END) AS mean
FROM bronze_rows WHERE load_dt IS NOT NULL GROUP BY 1, 2
UNION ALL
SELECT CAST(date_trunc('month', load_dt AT TIME ZONE 'UTC') AS DATE) AS month, regexp_extract(url_decode(regexp_replace(regexp_replace(load_source, '^file:', ''), '^/+', '/')), '^(.*)/', 1) AS feed_folder,
       'pH' AS column_name, count(CASE WHEN NOT isnan(pH::DOUBLE) THEN pH::DOUBLE END) AS values, avg(CASE WHEN NOT isnan(pH::DOUBLE) THEN pH::DOUBLE END) AS mean
FROM bronze_rows WHERE load_dt IS NOT NULL GROUP BY 1, 2
UNION ALL
SELECT CAST(date_trunc('month', load_dt AT TIME ZONE 'UTC') AS DATE) AS month, regexp_extract(url_decode(regexp_replace(regexp_replace(load_source, '^file:', ''), '^/+', '/')), '^(.*)/', 1) AS feed_folder,
       'sulphates' AS column_name, count(CASE WHEN NOT isnan(sulphates::DOUBLE) THEN sulphates::DOUBLE END) AS values, avg(CASE WHEN NOT isnan(sulphates::DOUBLE) THEN sulphates::DOUBLE END) AS mean
FROM bronze_rows WHERE load_dt IS NOT NULL GROUP BY 1, 2
UNION ALL
SELECT CAST(date_trunc('month', load_dt AT TIME ZONE 'UTC') AS DATE) AS month, regexp_extract(url_decode(regexp_replace(regexp_replace(load_source, '^file:', ''), '^/+', '/')), '^(.*)/', 1) AS feed_folder,
       'alcohol' AS column_name, count(CASE WHEN NOT isnan(alcohol::DOUBLE) THEN alcohol::DOUBLE END) AS values, avg(CASE WHEN NOT isnan(alcohol::DOUBLE) THEN alcohol::DOUBLE END) AS mean
FROM bronze_rows WHERE load_dt IS NOT NULL GROUP BY 1, 2
UNION ALL
SELECT CAST(date_trunc('month', load_dt AT TIME ZONE 'UTC') AS DATE) AS month, regexp_extract(url_decode(regexp_replace(regexp_replace(load_source, '^file:', ''), '^/+', '/')), '^(.*)/', 1) AS feed_folder,
       'quality' AS column_name, count(CASE WHEN NOT isnan(quality::DOUBLE) THEN quality::DOUBLE END) AS values, avg(CASE WHEN NOT isnan(quality::DOUBLE) THEN quality::DOUBLE END) AS mean
FROM bronze_rows WHERE load_dt IS NOT NULL GROUP BY 1, 2
