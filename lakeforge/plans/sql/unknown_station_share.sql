-- uses telemetry_prelude
SELECT CAST("timestamp" AS DATE) AS event_date, count(*) AS readings, count_if(station_id = 'UNKNOWN_STATION') AS unknown,
  count_if(station_id = 'UNKNOWN_STATION') / count(*) AS share
FROM silver WHERE "timestamp" IS NOT NULL GROUP BY 1
