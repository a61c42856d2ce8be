-- uses telemetry_prelude
SELECT station_id, date_trunc('hour', "timestamp") AS hour_start, count(*) AS readings, count(DISTINCT vehicle_id) AS vehicles,
  avg(power_kw) AS avg_power_kw, max(power_kw) AS max_power_kw
FROM readings WHERE "timestamp" IS NOT NULL AND is_charging GROUP BY 1, 2
