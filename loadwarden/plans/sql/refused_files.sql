WITH files AS (
    SELECT path FROM landing_files WHERE lower(name) LIKE '%.csv'
), heads AS (
    SELECT l.path, l.line AS head, list_transform(string_split(l.line, ','), lambda x: replace(x, ' ', '_')) AS names
    FROM landing_lines l JOIN files f ON f.path = l.path WHERE l.line_no = 1
), data AS (
    SELECT l.path, l.line_no, l.line, string_split(l.line, ',') AS fields, h.names
    FROM landing_lines l JOIN heads h ON h.path = l.path WHERE l.line_no >= 2
), bad AS (
    SELECT path, min(line_no) AS line_no FROM data WHERE (nullif(fields[list_position(names, 'fixed_acidity')], '') IS NOT NULL AND NOT regexp_full_match(nullif(fields[list_position(names, 'fixed_acidity')], ''), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)|NaN')) OR (nullif(fields[list_position(names, 'volatile_acidity')], '') IS NOT NULL AND NOT regexp_full_match(nullif(fields[list_position(names, 'volatile_acidity')], ''), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)|NaN')) OR (nullif(fields[list_position(names, 'citric_acid')], '') IS NOT NULL AND NOT regexp_full_match(nullif(fields[list_position(names, 'citric_acid')], ''), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)|NaN')) OR (nullif(fields[list_position(names, 'residual_sugar')], '') IS NOT NULL AND NOT regexp_full_match(nullif(fields[list_position(names, 'residual_sugar')], ''), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)|NaN')) OR (nullif(fields[list_position(names, 'chlorides')], '') IS NOT NULL AND NOT regexp_full_match(nullif(fields[list_position(names, 'chlorides')], ''), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)|NaN')) OR (nullif(fields[list_position(names, 'free_sulfur_dioxide')], '') IS NOT NULL AND NOT regexp_full_match(nullif(fields[list_position(names, 'free_sulfur_dioxide')], ''), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)|NaN')) OR (nullif(fields[list_position(names, 'total_sulfur_dioxide')], '') IS NOT NULL AND NOT regexp_full_match(nullif(fields[list_position(names, 'total_sulfur_dioxide')], ''), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)|NaN')) OR (nullif(fields[list_position(names, 'density')], '') IS NOT NULL AND NOT regexp_full_match(nullif(fields[list_position(names, 'density')], ''), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)|NaN')) OR (nullif(fields[list_position(names, 'pH')], '') IS NOT NULL AND NOT regexp_full_match(nullif(fields[list_position(names, 'pH')], ''), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)|NaN')) OR (nullif(fields[list_position(names, 'sulphates')], '') IS NOT NULL AND NOT regexp_full_match(nullif(fields[list_position(names, 'sulphates')], ''), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)|NaN')) OR (nullif(fields[list_position(names, 'alcohol')], '') IS NOT NULL AND NOT regexp_full_match(nullif(fields[list_position(names, 'alcohol')], ''), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)|NaN')) OR (nullif(fields[list_position(names, 'quality')], '') IS NOT NULL AND (NOT regexp_full_match(nullif(fields[list_position(names, 'quality')], ''), '[+-]?[0-9]+') OR TRY_CAST(nullif(fields[list_position(names, 'quality')], '') AS INTEGER) IS NULL)) GROUP BY path
), verdict AS (
    SELECT f.path,
           CASE WHEN h.path IS NULL THEN 'empty'
                WHEN NOT (len(h.names) = 12 AND len(list_distinct(h.names)) = 12 AND list_has_all(h.names, ['fixed_acidity', 'volatile_acidity', 'citric_acid', 'residual_sugar', 'chlorides', 'free_sulfur_dioxide', 'total_sulfur_dioxide', 'density', 'pH', 'sulphates', 'alcohol', 'quality'])) THEN 'bad_header'
                WHEN b.path IS NOT NULL THEN 'bad_value' END AS reason,
           h.head, b.line_no AS bad_line_no
    FROM files f LEFT JOIN heads h ON h.path = f.path LEFT JOIN bad b ON b.path = f.path
)
SELECT v.path, v.reason,
       CAST(CASE WHEN v.reason = 'bad_header' THEN 1 WHEN v.reason = 'bad_value' THEN v.bad_line_no END AS INTEGER) AS first_line_no,
       CASE WHEN v.reason = 'bad_header' THEN v.head
            WHEN v.reason = 'bad_value' THEN (SELECT l.line FROM landing_lines l WHERE l.path = v.path AND l.line_no = v.bad_line_no) END AS first_line
FROM verdict v WHERE v.reason IS NOT NULL
