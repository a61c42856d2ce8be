-- uses listed_prelude
SELECT response_id, position, CAST(form AS VARCHAR) AS form FROM listed
WHERE json_type(form) = 'OBJECT' AND json_type(form, '$.decode_template') = 'ARRAY'
  AND coalesce(list_bool_or(list_transform(json_extract(form, '$.decode_template[*]'),
    lambda i: json_type(i, '$.sections') = 'ARRAY' AND coalesce(list_bool_or(list_transform(json_extract(i, '$.sections[*]'),
      lambda f: json_type(f, '$.field_value') = 'VARCHAR' AND contains(json_extract_string(f, '$.field_value'), 'F_10016.pdf'))), false))), false)
