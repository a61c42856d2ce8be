WITH vals AS (
  SELECT code, list_transform(list_filter(json_extract(doc, '$.decode_template[*]'), lambda e: json_type(e, '$.field_value') = 'VARCHAR'),
    lambda e: json_extract_string(e, '$.field_value')) AS v
  FROM form_store WHERE json_valid(doc) AND json_type(doc, '$.decode_template') = 'ARRAY'
), terms AS (SELECT unnest(['F_10016.pdf', 'F_10040.pdf', 'list=PL1', 'café', 'REPLACED']) AS term)
SELECT term, code FROM vals, terms WHERE coalesce(list_bool_or(list_transform(v, lambda s: contains(s, term))), false)
