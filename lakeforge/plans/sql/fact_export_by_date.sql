-- uses telemetry_prelude
SELECT CAST(r."timestamp" AS DATE) AS event_date, count(*) AS rows
FROM readings r LEFT JOIN (SELECT driver_id FROM driver_versions WHERE is_current) k ON r.driver_id = k.driver_id
GROUP BY 1
