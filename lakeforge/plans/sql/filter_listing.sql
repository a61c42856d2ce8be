-- uses listed_prelude
SELECT response_id, position, form_id, json_extract_string(form, '$.type') AS type FROM judged
WHERE is_obj AND json_type(form, '$.type') = 'VARCHAR' AND json_extract_string(form, '$.type') IN ('note', 'report')
  AND CASE WHEN json_type(form, '$.parent_form_id') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract_string(form, '$.parent_form_id') AS DOUBLE) = 1000
        WHEN json_type(form, '$.parent_form_id') = 'VARCHAR' AND regexp_full_match(json_extract_string(form, '$.parent_form_id'), '[0-9]+')
          THEN TRY_CAST(json_extract_string(form, '$.parent_form_id') AS BIGINT) = 1000
        ELSE false END
