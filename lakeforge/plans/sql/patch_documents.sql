WITH p AS (
  SELECT code, requested_at, request_id, payload FROM form_requests
  WHERE action = 'patch' AND code IS NOT NULL AND CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' ELSE false END
), entries AS (
  SELECT code, requested_at, request_id, unnest(json_keys(payload)) AS attr, payload FROM p
), last_values AS (
  SELECT code, attr, arg_max(json_extract(payload, '$."' || attr || '"'), (requested_at, request_id)) AS value
  FROM entries WHERE attr <> 'code_synchronisations' GROUP BY code, attr
), grouped AS (
  SELECT code, json_group_object(attr, value) AS s FROM last_values GROUP BY code
), sets AS (
  SELECT c.code, coalesce(g.s, '{}') AS s FROM (SELECT DISTINCT code FROM p) c LEFT JOIN grouped g USING (code)
)
SELECT coalesce(s.code, f.code) AS code,
  CASE WHEN s.code IS NULL THEN f.doc
    ELSE CAST(json_merge_patch(CASE WHEN json_valid(f.doc) AND json_type(f.doc) = 'OBJECT' THEN f.doc ELSE '{}' END, s.s) AS VARCHAR) END AS doc
FROM form_store f FULL OUTER JOIN sets s ON f.code = s.code
