WITH files AS (
    SELECT path FROM landing_files WHERE lower(name) LIKE '%.csv'
), heads AS (
    SELECT l.path, list_transform(string_split(l.line, ','), lambda x: replace(x, ' ', '_')) AS names
    FROM landing_lines l JOIN files f ON f.path = l.path WHERE l.line_no = 1
), data AS (
    SELECT l.path, string_split(l.line, ',') AS fields, h.names
    FROM landing_lines l JOIN heads h ON h.path = l.path WHERE l.line_no >= 2
), flags AS (
    SELECT path, count(*) AS data_lines, bool_or((nullif(fields[list_position(names, 'fixed_acidity')], '') IS NOT NULL AND NOT regexp_full_match(nullif(fields[list_position(names, 'fixed_acidity')], ''), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)|NaN'))) AS bad_fixed_acidity, bool_or((nullif(fields[list_position(names, 'volatile_acidity')], '') IS NOT NULL AND NOT regexp_full_match(nullif(fields[list_position(names, 'volatile_acidity')], ''), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)|NaN'))) AS bad_volatile_acidity, bool_or((nullif(fields[list_position(names, 'citric_acid')], '') IS NOT NULL AND NOT regexp_full_match(nullif(fields[list_position(names, 'citric_acid')], ''), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)|NaN'))) AS bad_citric_acid, bool_or((nullif(fields[list_position(names, 'residual_sugar')], '') IS NOT NULL AND NOT regexp_full_match(nullif(fields[list_position(names, 'residual_sugar')], ''), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)|NaN'))) AS bad_residual_sugar, bool_or((nullif(fields[list_position(names, 'chlorides')], '') IS NOT NULL AND NOT regexp_full_match(nullif(fields[list_position(names, 'chlorides')], ''), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)|NaN'))) AS bad_chlorides, bool_or((nullif(fields[list_position(names, 'free_sulfur_dioxide')], '') IS NOT NULL AND NOT regexp_full_match(nullif(fields[list_position(names, 'free_sulfur_dioxide')], ''), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)|NaN'))) AS bad_free_sulfur_dioxide, bool_or((nullif(fields[list_position(names, 'total_sulfur_dioxide')], '') IS NOT NULL AND NOT regexp_full_match(nullif(fields[list_position(names, 'total_sulfur_dioxide')], ''), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)|NaN'))) AS bad_total_sulfur_dioxide, bool_or((nullif(fields[list_position(names, 'density')], '') IS NOT NULL AND NOT regexp_full_match(nullif(fields[list_position(names, 'density')], ''), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)|NaN'))) AS bad_density, bool_or((nullif(fields[list_position(names, 'pH')], '') IS NOT NULL AND NOT regexp_full_match(nullif(fields[list_position(names, 'pH')], ''), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)|NaN'))) AS bad_pH, bool_or((nullif(fields[list_position(names, 'sulphates')], '') IS NOT NULL AND NOT regexp_full_match(nullif(fields[list_position(names, 'sulphates')], ''), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)|NaN'))) AS bad_sulphates, bool_or((nullif(fields[list_position(names, 'alcohol')], '') IS NOT NULL AND NOT regexp_full_match(nullif(fields[list_position(names, 'alcohol')], ''), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)|NaN'))) AS bad_alcohol, bool_or((nullif(fields[list_position(names, 'quality')], '') IS NOT NULL AND (NOT regexp_full_match(nullif(fields[list_position(names, 'quality')], ''), '[+-]?[0-9]+') OR TRY_CAST(nullif(fields[list_position(names, 'quality')], '') AS INTEGER) IS NULL))) AS bad_quality
    FROM data GROUP BY path
)
SELECT h.path, CAST(len(h.names) AS INTEGER) AS column_count,
       list_filter(['fixed_acidity', 'volatile_acidity', 'citric_acid', 'residual_sugar', 'chlorides', 'free_sulfur_dioxide', 'total_sulfur_dioxide', 'density', 'pH', 'sulphates', 'alcohol', 'quality'], lambda x: NOT list_contains(h.names, x)) AS missing,
       list_filter(h.names, lambda x: NOT list_contains(['fixed_acidity', 'volatile_acidity', 'citric_acid', 'residual_sugar', 'chlorides', 'free_sulfur_dioxide', 'total_sulfur_dioxide', 'density', 'pH', 'sulphates', 'alcohol', 'quality'], x)) AS extra,
       list_filter(h.names, lambda x: list_contains(['fixed_acidity', 'volatile_acidity', 'citric_acid', 'residual_sugar', 'chlorides', 'free_sulfur_dioxide', 'total_sulfur_dioxide', 'density', 'pH', 'sulphates', 'alcohol', 'quality'], x)) <> list_filter(['fixed_acidity', 'volatile_acidity', 'citric_acid', 'residual_sugar', 'chlorides', 'free_sulfur_dioxide', 'total_sulfur_dioxide', 'density', 'pH', 'sulphates', 'alcohol', 'quality'], lambda x: list_contains(h.names, x)) AS reordered,
       coalesce(list_filter([CASE WHEN f.bad_fixed_acidity THEN 'fixed_acidity' END, CASE WHEN f.bad_volatile_acidity THEN 'volatile_acidity' END, CASE WHEN f.bad_citric_acid THEN 'citric_acid' END, CASE WHEN f.bad_residual_sugar THEN 'residual_sugar' END, CASE WHEN f.bad_chlorides THEN 'chlorides' END, CASE WHEN f.bad_free_sulfur_dioxide THEN 'free_sulfur_dioxide' END, CASE WHEN f.bad_total_sulfur_dioxide THEN 'total_sulfur_dioxide' END, CASE WHEN f.bad_density THEN 'density' END, CASE WHEN f.bad_pH THEN 'pH' END, CASE WHEN f.bad_sulphates THEN 'sulphates' END, CASE WHEN f.bad_alcohol THEN 'alcohol' END, CASE WHEN f.bad_quality THEN 'quality' END], lambda x: x IS NOT NULL), []) AS misfit,
       coalesce(f.data_lines, 0) AS data_lines
FROM heads h LEFT JOIN flags f ON f.path = h.path
