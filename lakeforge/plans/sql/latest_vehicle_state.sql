-- uses telemetry_prelude
SELECT vehicle_id, "timestamp" AS last_seen, odo_km, soc, station_id, is_charging, readings FROM (
  SELECT *, count(*) OVER (PARTITION BY vehicle_id) AS readings,
    row_number() OVER (PARTITION BY vehicle_id ORDER BY "timestamp" DESC, odo_km DESC NULLS LAST, soc DESC NULLS LAST,
      station_id DESC NULLS LAST, is_charging DESC NULLS LAST) AS r
  FROM silver WHERE vehicle_id IS NOT NULL AND "timestamp" IS NOT NULL) WHERE r = 1
