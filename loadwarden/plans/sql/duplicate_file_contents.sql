WITH content AS (
    SELECT f.path, f.size, coalesce(string_agg(l.line || chr(10), '' ORDER BY l.line_no), '') AS body
    FROM landing_files f LEFT JOIN landing_lines l ON l.path = f.path
    WHERE f.name NOT LIKE '%/'
    GROUP BY f.path, f.size
), groups AS (
    SELECT body, min(path) AS group_first, count(*) AS group_files FROM content GROUP BY body HAVING count(*) >= 2
)
SELECT c.path, c.size, g.group_first, g.group_files FROM content c JOIN groups g ON g.body = c.body
