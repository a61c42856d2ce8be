-- uses telemetry_prelude
, votes AS (
  SELECT station_lat, station_lon, station_id, count(*) AS n FROM parsed
  WHERE station_id NOT IN ('', 'UNKNOWN_STATION') AND station_lat IS NOT NULL AND station_lon IS NOT NULL GROUP BY ALL
), owners AS (
  SELECT * FROM votes QUALIFY row_number() OVER (PARTITION BY station_lat, station_lon ORDER BY n DESC, station_id) = 1
)
SELECT p.vehicle_id, p.driver_id, p."timestamp", p.station_lat, p.station_lon, o.station_id AS recovered_station_id
FROM parsed p LEFT JOIN owners o ON p.station_lat = o.station_lat AND p.station_lon = o.station_lon
WHERE p.station_id IS NULL OR p.station_id IN ('', 'UNKNOWN_STATION')
