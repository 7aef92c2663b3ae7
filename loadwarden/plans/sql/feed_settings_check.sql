WITH d AS (
    SELECT doc_path, doc_text, coalesce(json_valid(doc_text) AND json_type(doc_text) = 'OBJECT' AND NOT regexp_matches(doc_text, ',\s*[}\]]'), false) AS valid FROM feed_settings
), missing AS (
    SELECT doc_path, 'missing:' || f AS problem
    FROM d, (VALUES ('store_loc'), ('db_name'), ('track_table_name')) t(f)
    WHERE valid AND NOT list_contains(json_keys(doc_text), f)
), dup AS (
    SELECT a.doc_path, 'duplicate_of:' || min(b.doc_path) AS problem
    FROM d a JOIN d b ON a.doc_text = b.doc_text AND a.doc_path <> b.doc_path
    GROUP BY a.doc_path
)
SELECT doc_path, 'invalid_json' AS problem FROM d WHERE NOT valid
UNION ALL SELECT * FROM missing
UNION ALL SELECT * FROM dup
