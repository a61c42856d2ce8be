-- uses telemetry_prelude
, dim_vehicle AS (
  SELECT * FROM (
    SELECT vehicle_id, vin, make, model, row_number() OVER (PARTITION BY vehicle_id ORDER BY "timestamp" DESC NULLS LAST, vin DESC NULLS LAST,
      make DESC NULLS LAST, model DESC NULLS LAST, year DESC NULLS LAST, battery_kwh DESC NULLS LAST, odo_km DESC NULLS LAST) AS r
    FROM silver) WHERE r = 1
), dim_station AS (
  SELECT * FROM (
    SELECT station_id, station_name, row_number() OVER (PARTITION BY station_id ORDER BY "timestamp" DESC NULLS LAST, station_name DESC NULLS LAST,
      station_power_kw DESC NULLS LAST, station_lat DESC NULLS LAST, station_lon DESC NULLS LAST) AS r
    FROM silver) WHERE r = 1
), members AS (
  SELECT driver_id, driver_name, sha256(coalesce(driver_name, 'NA')) AS h FROM (
    SELECT driver_id, driver_name, row_number() OVER (PARTITION BY driver_id ORDER BY "timestamp" DESC NULLS LAST, driver_name DESC NULLS LAST) AS r
    FROM silver) WHERE r = 1
), cur AS (
  SELECT driver_id, sha256(coalesce(driver_name, 'NA')) AS h FROM driver_versions WHERE is_current
), new_versions AS (
  SELECT m.driver_id, m.driver_name FROM members m
  WHERE NOT EXISTS (SELECT 1 FROM cur c WHERE c.driver_id IS NOT DISTINCT FROM m.driver_id AND c.h = m.h)
), new_current AS (
  SELECT driver_id FROM new_versions
  UNION ALL
  SELECT c.driver_id FROM cur c LEFT JOIN members m ON c.driver_id IS NOT DISTINCT FROM m.driver_id WHERE m.h IS NULL OR m.h = c.h
), fact AS (
  SELECT r.vehicle_id, r.station_id FROM readings r LEFT JOIN new_current k ON r.driver_id = k.driver_id
), served_text AS (
  SELECT 'dim_vehicle' AS table_name, 'vehicle_id' AS column_name, vehicle_id AS v FROM dim_vehicle
  UNION ALL SELECT 'dim_vehicle', 'vin', vin FROM dim_vehicle
  UNION ALL SELECT 'dim_vehicle', 'make', make FROM dim_vehicle
  UNION ALL SELECT 'dim_vehicle', 'model', model FROM dim_vehicle
  UNION ALL SELECT 'dim_station', 'station_id', station_id FROM dim_station
  UNION ALL SELECT 'dim_station', 'station_name', station_name FROM dim_station
  UNION ALL SELECT 'dim_driver', 'driver_id', driver_id FROM driver_versions
  UNION ALL SELECT 'dim_driver', 'driver_id', driver_id FROM new_versions
  UNION ALL SELECT 'dim_driver', 'driver_name', driver_name FROM driver_versions
  UNION ALL SELECT 'dim_driver', 'driver_name', driver_name FROM new_versions
  UNION ALL SELECT 'dim_time', 'day_of_week', dayname("timestamp") FROM (SELECT DISTINCT "timestamp" FROM silver)
  UNION ALL SELECT 'fact_charging', 'vehicle_id', vehicle_id FROM fact
  UNION ALL SELECT 'fact_charging', 'station_id', station_id FROM fact
), served_types(table_name, column_name, sql_type) AS (
  VALUES ('dim_vehicle', 'vehicle_id', 'VARCHAR'), ('dim_vehicle', 'vin', 'VARCHAR'), ('dim_vehicle', 'make', 'VARCHAR'),
    ('dim_vehicle', 'model', 'VARCHAR'), ('dim_vehicle', 'year', 'INT'), ('dim_vehicle', 'battery_kwh', 'INT'), ('dim_vehicle', 'odo_km', 'FLOAT'),
    ('dim_station', 'station_id', 'VARCHAR'), ('dim_station', 'station_name', 'VARCHAR'), ('dim_station', 'station_power_kw', 'INT'),
    ('dim_station', 'station_lat', 'FLOAT'), ('dim_station', 'station_lon', 'FLOAT'),
    ('dim_driver', 'driver_id', 'VARCHAR'), ('dim_driver', 'driver_name', 'VARCHAR'), ('dim_driver', 'effective_from', 'DATETIME2'),
    ('dim_driver', 'surrogate_key', 'BIGINT'), ('dim_driver', 'effective_to', 'DATETIME2'), ('dim_driver', 'is_current', 'INT'),
    ('dim_time', 'timestamp', 'DATETIME2'), ('dim_time', 'date', 'DATE'), ('dim_time', 'hour', 'INT'), ('dim_time', 'minute', 'INT'),
    ('dim_time', 'second', 'INT'), ('dim_time', 'day_of_week', 'VARCHAR'), ('dim_time', 'month', 'INT'), ('dim_time', 'year', 'INT'),
    ('dim_time', 'is_weekend', 'INT'), ('dim_time', 'surrogate_key', 'BIGINT'),
    ('fact_charging', 'fact_id', 'BIGINT'), ('fact_charging', 'vehicle_id', 'VARCHAR'), ('fact_charging', 'station_id', 'VARCHAR'),
    ('fact_charging', 'driver_sk', 'BIGINT'), ('fact_charging', 'time_sk', 'BIGINT'), ('fact_charging', 'timestamp', 'DATETIME2'),
    ('fact_charging', 'event_date', 'DATE'), ('fact_charging', 'speed_kmh', 'FLOAT'), ('fact_charging', 'soc', 'INT'),
    ('fact_charging', 'power_kw', 'FLOAT'), ('fact_charging', 'distance_delta_km', 'FLOAT'), ('fact_charging', 'odo_km', 'FLOAT'),
    ('fact_charging', 'is_charging', 'INT'), ('fact_charging', 'event_ingestion_time', 'DATETIME2')
)
SELECT d.table_name, d.column_name, CASE WHEN s.sql_type IS NULL THEN 'missing' ELSE 'type' END AS problem, CAST(NULL AS BIGINT) AS rows
FROM (SELECT DISTINCT table_name, column_name, sql_type FROM serving_columns) d
LEFT JOIN served_types s ON d.table_name = s.table_name AND d.column_name = s.column_name
WHERE s.sql_type IS NULL OR upper(d.sql_type) <> s.sql_type
UNION ALL
SELECT t.table_name, t.column_name, 'too_long', count(*)
FROM served_text t JOIN (SELECT DISTINCT table_name, column_name, sql_type, max_length FROM serving_columns) d
  ON t.table_name = d.table_name AND t.column_name = d.column_name
JOIN served_types s ON s.table_name = d.table_name AND s.column_name = d.column_name AND upper(d.sql_type) = s.sql_type
WHERE upper(d.sql_type) = 'VARCHAR' AND d.max_length IS NOT NULL AND length(t.v) > d.max_length
GROUP BY 1, 2
