WITH puts AS (
  SELECT code, arg_max(payload, (requested_at, request_id)) AS doc FROM form_requests
  WHERE action = 'put' AND code IS NOT NULL AND CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' ELSE false END GROUP BY code
)
SELECT code, doc FROM form_store WHERE code NOT IN (SELECT code FROM puts)
UNION ALL SELECT code, doc FROM puts
