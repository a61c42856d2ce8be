-- uses telemetry_prelude
SELECT raw_json, count(*) AS copies FROM objects WHERE j IS NULL GROUP BY raw_json
