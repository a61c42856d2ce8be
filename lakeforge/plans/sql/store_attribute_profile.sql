WITH objs AS (SELECT doc FROM form_store WHERE json_valid(doc) AND json_type(doc) = 'OBJECT'),
keys AS (SELECT doc, unnest(json_keys(doc)) AS attribute FROM objs)
SELECT attribute, CASE t WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null'
  WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' ELSE 'number' END AS kind, count(*) AS items
FROM (SELECT attribute, json_type(doc -> ('$."' || attribute || '"')) AS t FROM keys)
GROUP BY 1, 2
