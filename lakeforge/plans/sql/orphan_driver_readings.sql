-- uses telemetry_prelude
SELECT driver_id, vehicle_id, station_id, "timestamp" FROM readings r
WHERE driver_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM driver_versions d WHERE d.is_current AND d.driver_id = r.driver_id)
