WITH shape AS (
    SELECT path, count(*) AS n,
           count(*) FILTER (WHERE line_no = 1 AND NOT regexp_matches(line, '^\s*$')) AS head,
           count(*) FILTER (WHERE line_no <> 1 AND NOT regexp_matches(line, '^\s*$')) AS other
    FROM landing_lines GROUP BY path
)
SELECT f.path, f.name,
       CASE WHEN s.n IS NULL THEN 'empty' ELSE 'header_only' END AS kind, f.size, f.modified_at
FROM landing_files f LEFT JOIN shape s ON s.path = f.path
WHERE lower(f.name) LIKE '%.csv' AND (s.n IS NULL OR (s.head > 0 AND s.other = 0))
