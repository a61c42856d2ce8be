-- uses telemetry_prelude
SELECT vehicle_id, "timestamp", prev_odo_km, odo_km FROM (
  SELECT vehicle_id, "timestamp", odo_km, lag(odo_km) OVER (PARTITION BY vehicle_id ORDER BY "timestamp", odo_km) AS prev_odo_km
  FROM readings WHERE vehicle_id IS NOT NULL AND "timestamp" IS NOT NULL)
WHERE odo_km < prev_odo_km
