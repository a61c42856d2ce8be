WITH r AS (
  SELECT request_id, action, code, requested_at,
    coalesce(code IS NOT NULL AND (action NOT IN ('put', 'patch') OR (CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' ELSE false END)), false) AS applied
  FROM form_requests
), marked AS (
  SELECT r.*, coalesce(f.present, false) AS initial,
    CASE WHEN applied AND action IN ('put', 'patch') THEN true WHEN applied AND action = 'delete' THEN false END AS sets
  FROM r LEFT JOIN (SELECT DISTINCT code, true AS present FROM form_store) f ON r.code = f.code
), seq AS (
  SELECT *,
    last_value(sets IGNORE NULLS) OVER (PARTITION BY code ORDER BY requested_at, request_id
      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS after_mark,
    last_value(sets IGNORE NULLS) OVER (PARTITION BY code ORDER BY requested_at, request_id
      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before_mark
  FROM marked
)
SELECT request_id, action,
  CASE WHEN code IS NULL THEN false ELSE coalesce(before_mark, initial) END AS existed_before,
  CASE WHEN code IS NULL THEN false ELSE coalesce(after_mark, initial) END AS exists_after,
  applied
FROM seq
