SELECT doc_path, coalesce(json_valid(doc_text) AND json_type(doc_text) = 'OBJECT' AND NOT regexp_matches(doc_text, ',\s*[}\]]'), false) AS valid,
       CASE WHEN coalesce(json_valid(doc_text) AND json_type(doc_text) = 'OBJECT' AND NOT regexp_matches(doc_text, ',\s*[}\]]'), false) THEN json_extract_string(doc_text, '$.store_loc') END AS store_loc, CASE WHEN coalesce(json_valid(doc_text) AND json_type(doc_text) = 'OBJECT' AND NOT regexp_matches(doc_text, ',\s*[}\]]'), false) THEN json_extract_string(doc_text, '$.db_name') END AS db_name, CASE WHEN coalesce(json_valid(doc_text) AND json_type(doc_text) = 'OBJECT' AND NOT regexp_matches(doc_text, ',\s*[}\]]'), false) THEN json_extract_string(doc_text, '$.track_table_name') END AS track_table_name, CASE WHEN coalesce(json_valid(doc_text) AND json_type(doc_text) = 'OBJECT' AND NOT regexp_matches(doc_text, ',\s*[}\]]'), false) THEN json_extract_string(doc_text, '$.source_folder') END AS source_folder, CASE WHEN coalesce(json_valid(doc_text) AND json_type(doc_text) = 'OBJECT' AND NOT regexp_matches(doc_text, ',\s*[}\]]'), false) THEN json_extract_string(doc_text, '$.target_table') END AS target_table
FROM feed_settings
