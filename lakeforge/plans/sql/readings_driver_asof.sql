-- uses telemetry_prelude
, dm AS (
  SELECT driver_id, day, driver_name, sha256(coalesce(driver_name, 'NA')) AS h FROM (
    SELECT driver_id, CAST("timestamp" AS DATE) AS day, driver_name,
      row_number() OVER (PARTITION BY driver_id, CAST("timestamp" AS DATE) ORDER BY "timestamp" DESC, driver_name DESC NULLS LAST) AS r
    FROM silver WHERE "timestamp" IS NOT NULL AND CAST("timestamp" AS DATE) BETWEEN DATE '2026-03-01' AND DATE '2026-03-30')
  WHERE r = 1
), base AS (
  SELECT driver_id, driver_name, timezone('UTC', effective_from) AS ef, timezone('UTC', effective_to) AS et, is_current,
    sha256(coalesce(driver_name, 'NA')) AS h
  FROM driver_versions
), c0 AS (
  SELECT driver_id, list(h) AS hs FROM base WHERE is_current GROUP BY driver_id
), seq AS (
  SELECT m.*, lag(m.h) OVER (PARTITION BY m.driver_id ORDER BY m.day) AS prev,
    row_number() OVER (PARTITION BY m.driver_id ORDER BY m.day) AS rn, c.hs
  FROM dm m LEFT JOIN c0 c ON m.driver_id IS NOT DISTINCT FROM c.driver_id
), marked AS (
  SELECT *, CASE WHEN rn = 1 THEN NOT coalesce(list_contains(hs, h), false) ELSE h <> prev END AS change FROM seq
), changes AS (
  SELECT *, lead(day) OVER (PARTITION BY driver_id ORDER BY day) AS nxt FROM marked WHERE change
), summary AS (
  SELECT driver_id, arg_min(h, day) AS h1, min(day) AS d1, min(CASE WHEN change THEN day END) AS dc FROM marked GROUP BY driver_id
), history AS (
  SELECT b.driver_id, b.driver_name, b.ef,
    CASE WHEN NOT b.is_current OR s.d1 IS NULL THEN b.et
      WHEN b.h <> s.h1 THEN CAST(s.d1 + 1 AS TIMESTAMP)
      WHEN s.dc IS NOT NULL THEN CAST(s.dc + 1 AS TIMESTAMP)
      ELSE b.et END AS et
  FROM base b LEFT JOIN summary s ON b.driver_id IS NOT DISTINCT FROM s.driver_id
  UNION ALL
  SELECT driver_id, driver_name, CAST(day + 1 AS TIMESTAMP), CAST(nxt + 1 AS TIMESTAMP) FROM changes
), r AS (
  SELECT DISTINCT "timestamp", station_id, driver_id, vehicle_id FROM readings
  WHERE driver_id IS NOT NULL AND "timestamp" IS NOT NULL
), cand AS (
  SELECT r.vehicle_id, r.driver_id, r.station_id, r."timestamp", h.driver_name, h.ef,
    h.ef IS NOT NULL AND (h.et IS NULL OR h.et > r."timestamp") AS valid
  FROM r LEFT JOIN history h ON h.driver_id = r.driver_id AND h.ef <= r."timestamp"
), ranked AS (
  SELECT *, count_if(valid) OVER w AS nv,
    row_number() OVER (PARTITION BY vehicle_id, driver_id, station_id, "timestamp" ORDER BY ef DESC NULLS LAST, driver_name DESC NULLS LAST) AS latest,
    row_number() OVER (PARTITION BY vehicle_id, driver_id, station_id, "timestamp" ORDER BY valid DESC) AS first_valid
  FROM cand
  WINDOW w AS (PARTITION BY vehicle_id, driver_id, station_id, "timestamp")
)
SELECT vehicle_id, driver_id, station_id, "timestamp", driver_name FROM ranked
WHERE (nv = 1 AND first_valid = 1) OR (nv <> 1 AND latest = 1)
