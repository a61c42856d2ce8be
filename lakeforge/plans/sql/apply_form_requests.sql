WITH r AS (
  SELECT *, (requested_at, request_id) AS o FROM form_requests
  WHERE code IS NOT NULL AND (action NOT IN ('put', 'patch') OR (CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' ELSE false END))
), resets AS (
  SELECT code, arg_max(action, o) AS a, arg_max(payload, o) AS pl, max(o) AS at FROM r
  WHERE action IN ('put', 'delete') GROUP BY code
), p AS (
  SELECT r.code, r.o, r.payload FROM r LEFT JOIN resets s USING (code)
  WHERE r.action = 'patch' AND (s.at IS NULL OR r.o > s.at)
), entries AS (
  SELECT code, o, unnest(json_keys(payload)) AS attr, payload FROM p
), last_values AS (
  SELECT code, attr, arg_max(json_extract(payload, '$."' || attr || '"'), o) AS value
  FROM entries WHERE attr <> 'code_synchronisations' GROUP BY code, attr
), grouped AS (
  SELECT code, json_group_object(attr, value) AS s FROM last_values GROUP BY code
), sets AS (
  SELECT c.code, coalesce(g.s, '{}') AS s FROM (SELECT DISTINCT code FROM p) c LEFT JOIN grouped g USING (code)
), base AS (
  SELECT coalesce(f.code, s.code) AS code, CASE WHEN s.code IS NULL THEN f.doc WHEN s.a = 'put' THEN s.pl END AS doc
  FROM form_store f FULL OUTER JOIN resets s ON f.code = s.code
), final AS (
  SELECT coalesce(b.code, t.code) AS code,
    CASE WHEN t.code IS NULL THEN b.doc
      ELSE CAST(json_merge_patch(CASE WHEN json_valid(b.doc) AND json_type(b.doc) = 'OBJECT' THEN b.doc ELSE '{}' END, t.s) AS VARCHAR) END AS doc
  FROM base b FULL OUTER JOIN sets t ON b.code = t.code
)
SELECT code, doc FROM final WHERE doc IS NOT NULL
