-- Shared prelude of the telemetry expected-result SQL: Bronze rows, parsed events and Silver rows.
bronze AS (
  SELECT decode(value) AS raw_json, timezone('UTC', "timestamp") AS arrival FROM telemetry_feed
  UNION ALL
  SELECT raw_json, timezone('UTC', added_at) AS arrival FROM telemetry_manual
),
objects AS (
  SELECT raw_json, arrival,
    CASE WHEN json_valid(raw_json) AND json_type(raw_json) = 'OBJECT' THEN raw_json END AS j
  FROM bronze
),
parsed AS (
  SELECT arrival, j IS NOT NULL AS is_object,
    CASE WHEN json_type(j, '$.vehicle_id') = 'VARCHAR' THEN json_extract_string(j, '$.vehicle_id') END AS vehicle_id,
    CASE WHEN json_type(j, '$.vin') = 'VARCHAR' THEN json_extract_string(j, '$.vin') END AS vin,
    CASE WHEN json_type(j, '$.make') = 'VARCHAR' THEN json_extract_string(j, '$.make') END AS make,
    CASE WHEN json_type(j, '$.model') = 'VARCHAR' THEN json_extract_string(j, '$.model') END AS model,
    CASE WHEN json_type(j, '$.year') IN ('BIGINT', 'UBIGINT') AND TRY_CAST(json_extract_string(j, '$.year') AS BIGINT) BETWEEN -2147483648 AND 2147483647 THEN CAST(json_extract_string(j, '$.year') AS INTEGER) END AS year,
    CASE WHEN json_type(j, '$.battery_kwh') IN ('BIGINT', 'UBIGINT') AND TRY_CAST(json_extract_string(j, '$.battery_kwh') AS BIGINT) BETWEEN -2147483648 AND 2147483647 THEN CAST(json_extract_string(j, '$.battery_kwh') AS INTEGER) END AS battery_kwh,
    CASE WHEN json_type(j, '$.odo_km') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract_string(j, '$.odo_km') AS DOUBLE) END AS odo_km,
    CASE WHEN json_type(j, '$.driver_id') = 'VARCHAR' THEN json_extract_string(j, '$.driver_id') END AS driver_id,
    CASE WHEN json_type(j, '$.driver_name') = 'VARCHAR' THEN json_extract_string(j, '$.driver_name') END AS driver_name,
    CASE WHEN json_type(j, '$.station_id') = 'VARCHAR' THEN json_extract_string(j, '$.station_id') END AS station_id,
    CASE WHEN json_type(j, '$.station_name') = 'VARCHAR' THEN json_extract_string(j, '$.station_name') END AS station_name,
    CASE WHEN json_type(j, '$.station_power_kw') IN ('BIGINT', 'UBIGINT') AND TRY_CAST(json_extract_string(j, '$.station_power_kw') AS BIGINT) BETWEEN -2147483648 AND 2147483647 THEN CAST(json_extract_string(j, '$.station_power_kw') AS INTEGER) END AS station_power_kw,
    CASE WHEN json_type(j, '$.station_lat') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract_string(j, '$.station_lat') AS DOUBLE) END AS station_lat,
    CASE WHEN json_type(j, '$.station_lon') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract_string(j, '$.station_lon') AS DOUBLE) END AS station_lon,
    CASE WHEN json_type(j, '$.timestamp') = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$.timestamp'), '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?Z?') THEN TRY_CAST(replace(replace(json_extract_string(j, '$.timestamp'), 'T', ' '), 'Z', '') AS TIMESTAMP) END AS timestamp,
    CASE WHEN json_type(j, '$.speed_kmh') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract_string(j, '$.speed_kmh') AS DOUBLE) END AS speed_kmh,
    CASE WHEN json_type(j, '$.soc') IN ('BIGINT', 'UBIGINT') AND TRY_CAST(json_extract_string(j, '$.soc') AS BIGINT) BETWEEN -2147483648 AND 2147483647 THEN CAST(json_extract_string(j, '$.soc') AS INTEGER) END AS soc,
    CASE WHEN json_type(j, '$.power_kw') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract_string(j, '$.power_kw') AS DOUBLE) END AS power_kw,
    CASE WHEN json_type(j, '$.distance_delta_km') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(json_extract_string(j, '$.distance_delta_km') AS DOUBLE) END AS distance_delta_km,
    CASE WHEN json_type(j, '$.is_charging') = 'BOOLEAN' THEN CAST(json_extract_string(j, '$.is_charging') AS BOOLEAN) END AS is_charging
  FROM objects
),
silver_b AS (
  SELECT arrival,
    vehicle_id,
    CASE WHEN vin IS NULL OR vin = '' THEN 'VIN_UNKNOWN_' || vehicle_id ELSE vin END AS vin,
    CASE WHEN make IS NULL OR make = '' THEN 'Unknown Make' ELSE make END AS make,
    CASE WHEN model IS NULL OR model = '' THEN 'Unknown Model' ELSE model END AS model,
    coalesce(year, 2020) AS year,
    coalesce(battery_kwh, 50) AS battery_kwh,
    CASE WHEN odo_km IS NULL OR odo_km < 0 THEN 0.0 ELSE odo_km END AS odo_km,
    driver_id,
    CASE WHEN driver_name IS NULL OR driver_name = '' THEN 'Unknown Driver ' || driver_id ELSE driver_name END AS driver_name,
    sid AS station_id,
    CASE WHEN sid = 'UNKNOWN_STATION' OR station_name IS NULL OR station_name = '' THEN 'Unknown Station' ELSE station_name END AS station_name,
    CASE WHEN sid = 'UNKNOWN_STATION' THEN 0 ELSE coalesce(station_power_kw, 0) END AS station_power_kw,
    CASE WHEN sid = 'UNKNOWN_STATION' THEN 0.0 ELSE coalesce(station_lat, 0.0) END AS station_lat,
    CASE WHEN sid = 'UNKNOWN_STATION' THEN 0.0 ELSE coalesce(station_lon, 0.0) END AS station_lon,
    "timestamp",
    CASE WHEN speed_kmh IS NULL OR speed_kmh < 0 THEN 0.0 ELSE speed_kmh END AS speed_kmh,
    CASE WHEN soc IS NULL THEN 50 WHEN soc > 100 THEN 100 ELSE soc END AS soc,
    coalesce(power_kw, 0.0) AS power_kw,
    coalesce(distance_delta_km, 0.0) AS distance_delta_km,
    coalesce(is_charging, false) AS is_charging
  FROM (SELECT *, CASE WHEN station_id IS NULL OR station_id = '' THEN 'UNKNOWN_STATION' ELSE station_id END AS sid FROM parsed)
),
silver AS (
  SELECT * EXCLUDE (arrival) FROM silver_b
),
readings AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
      PARTITION BY "timestamp", station_id, driver_id, vehicle_id
      ORDER BY speed_kmh DESC NULLS LAST, soc DESC NULLS LAST, power_kw DESC NULLS LAST,
               distance_delta_km DESC NULLS LAST, odo_km DESC NULLS LAST, is_charging DESC NULLS LAST) AS rn
    FROM silver) WHERE rn = 1
)
