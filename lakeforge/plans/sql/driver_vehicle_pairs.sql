-- uses telemetry_prelude
SELECT driver_id, vehicle_id, min("timestamp") AS first_seen, max("timestamp") AS last_seen, count(*) AS readings
FROM silver WHERE driver_id IS NOT NULL AND vehicle_id IS NOT NULL AND "timestamp" IS NOT NULL GROUP BY 1, 2
