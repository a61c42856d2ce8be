WITH items AS (
  SELECT code, json_extract(doc, '$.decode_template[*]') AS l FROM form_store
  WHERE json_valid(doc) AND json_type(doc, '$.decode_template') = 'ARRAY'
), elems AS (
  SELECT code, CAST(generate_subscripts(l, 1) - 1 AS INTEGER) AS item_index, unnest(l) AS e FROM items
), secs AS (
  SELECT code, item_index, json_extract(e, '$.sections[*]') AS s FROM elems WHERE json_type(e, '$.sections') = 'ARRAY'
), sec_elems AS (
  SELECT code, item_index, CAST(generate_subscripts(s, 1) - 1 AS INTEGER) AS section_index, unnest(s) AS f FROM secs
)
SELECT code, 'field' AS level, item_index, CAST(NULL AS INTEGER) AS section_index, json_extract_string(e, '$.field_value') AS field_value
FROM elems WHERE json_type(e, '$.field_value') = 'VARCHAR'
UNION ALL
SELECT code, 'section', item_index, section_index, json_extract_string(f, '$.field_value')
FROM sec_elems WHERE json_type(f, '$.field_value') = 'VARCHAR'
