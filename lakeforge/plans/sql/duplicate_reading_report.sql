-- uses telemetry_prelude
SELECT vehicle_id, "timestamp", sum(n) AS copies, count(*) AS variants FROM (
  SELECT vehicle_id, vin, make, model, year, battery_kwh, odo_km, driver_id, driver_name, station_id, station_name, station_power_kw, station_lat, station_lon, "timestamp", speed_kmh, soc, power_kw, distance_delta_km, is_charging, count(*) AS n FROM silver
  WHERE vehicle_id IS NOT NULL AND "timestamp" IS NOT NULL
  GROUP BY ALL)
GROUP BY vehicle_id, "timestamp" HAVING sum(n) > 1
