WITH items AS (
  SELECT code, CASE
    WHEN json_type(doc, '$.id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(doc, '$.id') AS BIGINT)
    WHEN json_type(doc, '$.id') = 'VARCHAR' AND regexp_full_match(json_extract_string(doc, '$.id'), '[0-9]+')
      THEN TRY_CAST(json_extract_string(doc, '$.id') AS BIGINT) END AS form_id
  FROM form_store WHERE json_valid(doc)
)
SELECT DISTINCT i.form_id, i.code FROM items i JOIN (SELECT DISTINCT form_id FROM form_details) d ON i.form_id = d.form_id
