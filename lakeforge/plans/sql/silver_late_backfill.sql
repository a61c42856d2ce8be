-- uses telemetry_prelude
, batched AS (SELECT *, date_trunc('minute', arrival) AS batch FROM silver_b),
marks AS (
  SELECT batch, max(mx) OVER (ORDER BY batch ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL 10 MINUTE AS w
  FROM (SELECT batch, max("timestamp") AS mx FROM batched GROUP BY batch)
),
marked AS (
  SELECT b.*, NOT coalesce("timestamp" <= m.w, false) AS in_time FROM batched b JOIN marks m ON b.batch IS NOT DISTINCT FROM m.batch
)
SELECT vehicle_id, vin, make, model, year, battery_kwh, odo_km, driver_id, driver_name, station_id, station_name,
  station_power_kw, station_lat, station_lon, "timestamp", speed_kmh, soc, power_kw, distance_delta_km, is_charging, NOT in_time AS restored
FROM (
  SELECT *, row_number() OVER (PARTITION BY vehicle_id, "timestamp" ORDER BY in_time DESC, batch,
    vin DESC NULLS LAST, make DESC NULLS LAST, model DESC NULLS LAST, year DESC NULLS LAST, battery_kwh DESC NULLS LAST,
    odo_km DESC NULLS LAST, driver_id DESC NULLS LAST, driver_name DESC NULLS LAST, station_id DESC NULLS LAST,
    station_name DESC NULLS LAST, station_power_kw DESC NULLS LAST, station_lat DESC NULLS LAST, station_lon DESC NULLS LAST,
    speed_kmh DESC NULLS LAST, soc DESC NULLS LAST, power_kw DESC NULLS LAST, distance_delta_km DESC NULLS LAST,
    is_charging DESC NULLS LAST) AS r
  FROM marked) WHERE r = 1
