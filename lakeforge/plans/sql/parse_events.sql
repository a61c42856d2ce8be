-- uses telemetry_prelude
SELECT vehicle_id, vin, make, model, year, battery_kwh, odo_km, driver_id, driver_name, station_id, station_name, station_power_kw, station_lat, station_lon, "timestamp", speed_kmh, soc, power_kw, distance_delta_km, is_charging FROM parsed
