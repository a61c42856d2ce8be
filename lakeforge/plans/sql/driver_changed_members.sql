-- uses telemetry_prelude
, members AS (
  SELECT driver_id, driver_name, sha256(coalesce(driver_name, 'NA')) AS h FROM (
    SELECT driver_id, driver_name, row_number() OVER (PARTITION BY driver_id ORDER BY "timestamp" DESC NULLS LAST, driver_name DESC NULLS LAST) AS r
    FROM silver) WHERE r = 1
)
SELECT d.driver_id, d.surrogate_key, d.driver_name AS old_name, m.driver_name AS new_name
FROM driver_versions d JOIN members m ON d.driver_id IS NOT DISTINCT FROM m.driver_id
WHERE d.is_current AND sha256(coalesce(d.driver_name, 'NA')) <> m.h
