-- uses telemetry_prelude
, members AS (
  SELECT driver_id, sha256(coalesce(driver_name, 'NA')) AS h FROM (
    SELECT driver_id, driver_name, row_number() OVER (PARTITION BY driver_id ORDER BY "timestamp" DESC NULLS LAST, driver_name DESC NULLS LAST) AS r
    FROM silver) WHERE r = 1
), cur AS (
  SELECT driver_id, sha256(coalesce(driver_name, 'NA')) AS h FROM driver_versions WHERE is_current
), new_versions AS (
  SELECT m.driver_id FROM members m
  WHERE NOT EXISTS (SELECT 1 FROM cur c WHERE c.driver_id IS NOT DISTINCT FROM m.driver_id AND c.h = m.h)
), still_current AS (
  SELECT c.driver_id FROM cur c LEFT JOIN members m ON c.driver_id IS NOT DISTINCT FROM m.driver_id
  WHERE m.h IS NULL OR m.h = c.h
), new_current AS (
  SELECT driver_id FROM new_versions UNION ALL SELECT driver_id FROM still_current
)
SELECT 'dim_vehicle' AS table_name, count(DISTINCT coalesce(vehicle_id, chr(0))) AS rows FROM silver
UNION ALL SELECT 'dim_driver', (SELECT count(*) FROM driver_versions) + (SELECT count(*) FROM new_versions)
UNION ALL SELECT 'dim_station', count(DISTINCT station_id) FROM silver
UNION ALL SELECT 'dim_time', count(DISTINCT coalesce(CAST("timestamp" AS VARCHAR), 'none')) FROM silver
UNION ALL SELECT 'fact_trip', count(*) FROM readings r LEFT JOIN new_current k ON r.driver_id = k.driver_id
