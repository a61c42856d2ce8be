-- Shared prelude of the form-listing expected-result SQL: listed elements and their validity.
arrays AS (
  SELECT response_id, fetched_at, CASE
    WHEN NOT json_valid(body) THEN NULL
    WHEN json_type(body) = 'ARRAY' THEN json_extract(body, '$[*]')
    WHEN json_type(body, '$.data') = 'ARRAY' THEN json_extract(body, '$.data[*]')
    WHEN json_type(body, '$.myforms') = 'ARRAY' THEN json_extract(body, '$.myforms[*]') END AS l
  FROM form_listing
),
listed AS (
  SELECT response_id, fetched_at, CAST(generate_subscripts(l, 1) - 1 AS INTEGER) AS position, unnest(l) AS form
  FROM arrays WHERE l IS NOT NULL
),
attrs AS (
  SELECT *, json_type(form) = 'OBJECT' AS is_obj,
    json_type(form, '$.id') AS id_t, json_extract_string(form, '$.id') AS id_s,
    json_type(form, '$.code_synchronisations') AS code_t, json_extract_string(form, '$.code_synchronisations') AS code_s,
    json_extract(form, '$.id') AS id_j, json_extract(form, '$.code_synchronisations') AS code_j
  FROM listed
),
judged AS (
  SELECT *,
    CASE WHEN id_t IS NULL OR id_t = 'NULL' THEN false
      WHEN id_t = 'BOOLEAN' THEN id_s = 'true'
      WHEN id_t IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(id_s AS DOUBLE) <> 0
      WHEN id_t = 'VARCHAR' THEN id_s NOT IN ('', '0')
      WHEN id_t = 'ARRAY' THEN json_array_length(id_j) > 0
      ELSE len(json_keys(id_j)) > 0 END AS id_ok,
    CASE WHEN code_t IS NULL OR code_t = 'NULL' THEN false
      WHEN code_t = 'BOOLEAN' THEN code_s = 'true'
      WHEN code_t IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(code_s AS DOUBLE) <> 0
      WHEN code_t = 'VARCHAR' THEN code_s NOT IN ('', '0')
      WHEN code_t = 'ARRAY' THEN json_array_length(code_j) > 0
      ELSE len(json_keys(code_j)) > 0 END AS code_ok,
    CASE WHEN id_t IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(id_s AS BIGINT)
      WHEN id_t = 'DOUBLE' AND CAST(id_s AS DOUBLE) = floor(CAST(id_s AS DOUBLE)) THEN TRY_CAST(CAST(id_s AS DOUBLE) AS BIGINT)
      WHEN id_t = 'VARCHAR' AND regexp_full_match(id_s, '[0-9]+') THEN TRY_CAST(id_s AS BIGINT) END AS form_id,
    CASE WHEN code_t = 'BOOLEAN' THEN CASE WHEN code_s = 'true' THEN '1' ELSE '' END ELSE code_s END AS code
  FROM attrs
),
valid AS (SELECT * FROM judged WHERE is_obj AND id_ok AND code_ok)
