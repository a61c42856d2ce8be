-- uses telemetry_prelude
, members AS (
  SELECT driver_id, driver_name, sha256(coalesce(driver_name, 'NA')) AS h FROM (
    SELECT driver_id, driver_name, row_number() OVER (PARTITION BY driver_id ORDER BY "timestamp" DESC NULLS LAST, driver_name DESC NULLS LAST) AS r
    FROM silver) WHERE r = 1
), cur AS (
  SELECT driver_id, sha256(coalesce(driver_name, 'NA')) AS h FROM driver_versions WHERE is_current
)
SELECT m.driver_id, m.driver_name, m.h AS _hash,
  NOT EXISTS (SELECT 1 FROM cur c WHERE c.driver_id IS NOT DISTINCT FROM m.driver_id) AS is_new
FROM members m
WHERE NOT EXISTS (SELECT 1 FROM cur c WHERE c.driver_id IS NOT DISTINCT FROM m.driver_id AND c.h = m.h)
