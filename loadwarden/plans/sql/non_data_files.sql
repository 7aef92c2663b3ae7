SELECT path, name, size,
       CASE WHEN name LIKE '%/' THEN 'directory'
            WHEN lower(name) LIKE '%.tmp' THEN 'partial_upload'
            WHEN name LIKE '\_%' ESCAPE '\' THEN 'marker'
            ELSE 'other' END AS kind
FROM landing_files WHERE lower(name) NOT LIKE '%.csv'
