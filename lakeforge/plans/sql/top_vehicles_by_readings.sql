-- uses telemetry_prelude
, counts AS (SELECT vehicle_id, count(*) AS readings FROM readings WHERE vehicle_id IS NOT NULL AND "timestamp" IS NOT NULL GROUP BY 1),
total AS (SELECT sum(readings) AS t FROM counts)
SELECT CAST(row_number() OVER (ORDER BY readings DESC, vehicle_id) AS INTEGER) AS rank, vehicle_id, readings, readings / t AS share
FROM counts, total ORDER BY readings DESC, vehicle_id LIMIT 10
