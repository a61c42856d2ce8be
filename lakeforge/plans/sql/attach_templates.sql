-- uses listed_prelude
, latest AS (
  SELECT form_id, body FROM (
    SELECT form_id, body, row_number() OVER (PARTITION BY form_id ORDER BY fetched_at DESC, body DESC) AS r FROM form_details)
  WHERE r = 1
), tpl AS (
  SELECT form_id, CASE WHEN json_valid(body) THEN
      CASE WHEN coalesce(json_type(body, '$.myform.decode_template'), 'NULL') <> 'NULL'
        THEN CAST(json_extract(body, '$.myform.decode_template') AS VARCHAR) END END AS t
  FROM latest
)
SELECT v.response_id, v.position, v.form_id, v.code, coalesce(t.t, '[]') AS template
FROM valid v LEFT JOIN tpl t ON v.form_id = t.form_id
