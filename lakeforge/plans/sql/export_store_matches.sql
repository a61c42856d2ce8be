SELECT doc FROM form_store
WHERE CASE WHEN json_valid(doc) AND json_type(doc, '$.decode_template') = 'ARRAY' THEN coalesce(list_bool_or(list_transform(json_extract(doc, '$.decode_template[*]'), lambda e: json_type(e, '$.field_value') = 'VARCHAR' AND contains(json_extract_string(e, '$.field_value'), 'F_10016.pdf'))), false) ELSE false END

