-- uses telemetry_prelude
SELECT rule, rows FROM (
  SELECT
    count_if(soc > 100) AS soc_capped, count_if(soc IS NULL) AS soc_defaulted,
    count_if(odo_km < 0) AS odo_floored, count_if(odo_km IS NULL) AS odo_defaulted,
    count_if(speed_kmh < 0) AS speed_floored, count_if(speed_kmh IS NULL) AS speed_defaulted,
    count_if(power_kw IS NULL) AS power_defaulted, count_if(distance_delta_km IS NULL) AS distance_defaulted,
    count_if(year IS NULL) AS year_defaulted, count_if(battery_kwh IS NULL) AS battery_defaulted,
    count_if(is_charging IS NULL) AS charging_defaulted,
    count_if(station_id IS NULL OR station_id = '') AS station_unknown,
    count_if(station_id IS NULL OR station_id = '' OR station_id = 'UNKNOWN_STATION') AS station_reset,
    count_if(vin IS NULL OR vin = '') AS vin_filled, count_if(make IS NULL OR make = '') AS make_filled,
    count_if(model IS NULL OR model = '') AS model_filled,
    count_if(driver_name IS NULL OR driver_name = '') AS driver_name_filled,
    count_if("timestamp" IS NULL) AS timestamp_null, count_if(NOT is_object) AS unparsed
  FROM parsed
) UNPIVOT (rows FOR rule IN (soc_capped, soc_defaulted, odo_floored, odo_defaulted, speed_floored, speed_defaulted,
  power_defaulted, distance_defaulted, year_defaulted, battery_defaulted, charging_defaulted, station_unknown,
  station_reset, vin_filled, make_filled, model_filled, driver_name_filled, timestamp_null, unparsed))
