-- uses telemetry_prelude
SELECT CAST("timestamp" AS DATE) AS event_date, count(*) AS readings, count(DISTINCT vehicle_id) AS vehicles,
  count(DISTINCT driver_id) AS drivers, count(DISTINCT CASE WHEN station_id <> 'UNKNOWN_STATION' THEN station_id END) AS stations
FROM silver WHERE "timestamp" IS NOT NULL GROUP BY 1
