-- uses listed_prelude
SELECT response_id, position, CASE WHEN NOT is_obj THEN 'not_object' WHEN NOT id_ok THEN 'bad_id' ELSE 'bad_code' END AS reason
FROM judged WHERE NOT (is_obj AND id_ok AND code_ok)
