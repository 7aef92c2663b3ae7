SELECT path, name, size FROM landing_files WHERE name NOT LIKE '%/' ORDER BY encode(path) LIMIT 1
