-- uses telemetry_prelude
SELECT station_id, station_name, station_power_kw, station_lat, station_lon FROM (
  SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY "timestamp" DESC NULLS LAST, station_name DESC NULLS LAST,
    station_power_kw DESC NULLS LAST, station_lat DESC NULLS LAST, station_lon DESC NULLS LAST) AS r
  FROM silver) WHERE r = 1
