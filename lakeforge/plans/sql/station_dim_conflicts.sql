-- uses telemetry_prelude
SELECT station_id, count(*) AS variants, sum(n) AS readings FROM (
  SELECT station_id, station_name, station_power_kw, station_lat, station_lon, count(*) AS n FROM silver
  WHERE station_id <> 'UNKNOWN_STATION' GROUP BY ALL)
GROUP BY station_id HAVING count(*) > 1
