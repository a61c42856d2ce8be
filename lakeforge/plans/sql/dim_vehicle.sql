-- uses telemetry_prelude
SELECT vehicle_id, vin, make, model, year, battery_kwh, odo_km FROM (
  SELECT *, row_number() OVER (PARTITION BY vehicle_id ORDER BY "timestamp" DESC NULLS LAST, vin DESC NULLS LAST,
    make DESC NULLS LAST, model DESC NULLS LAST, year DESC NULLS LAST, battery_kwh DESC NULLS LAST, odo_km DESC NULLS LAST) AS r
  FROM silver) WHERE r = 1
