-- uses telemetry_prelude
, ordered AS (
  SELECT *, lag("timestamp") OVER w AS pt, lag(station_id) OVER w AS ps, lag(is_charging) OVER w AS pc,
    row_number() OVER w AS seq
  FROM readings WHERE vehicle_id IS NOT NULL AND "timestamp" IS NOT NULL
  WINDOW w AS (PARTITION BY vehicle_id ORDER BY "timestamp", station_id, soc, driver_id, power_kw, odo_km, speed_kmh, distance_delta_km)
), marked AS (
  SELECT *, CASE WHEN is_charging AND (pt IS NULL OR NOT pc OR ps <> station_id OR epoch_us("timestamp") - epoch_us(pt) > 1800000000)
    THEN seq END AS start_seq FROM ordered
), grouped AS (
  SELECT *, max(start_seq) OVER (PARTITION BY vehicle_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session
  FROM marked
)
SELECT vehicle_id, any_value(station_id) AS station_id, min("timestamp") AS session_start, max("timestamp") AS session_end,
  count(*) AS readings, max(power_kw) AS max_power_kw, arg_min(soc, seq) AS soc_start, arg_max(soc, seq) AS soc_end
FROM grouped WHERE is_charging GROUP BY vehicle_id, session
