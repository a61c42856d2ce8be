-- uses telemetry_prelude
SELECT vehicle_id, CAST("timestamp" AS DATE) AS event_date, count(*) AS readings, sum(distance_delta_km) AS distance_km,
  count_if(is_charging) AS charging_readings, max(odo_km) AS max_odo_km
FROM readings WHERE vehicle_id IS NOT NULL AND "timestamp" IS NOT NULL GROUP BY 1, 2
