-- uses telemetry_prelude
SELECT "timestamp", CAST("timestamp" AS DATE) AS date, CAST(hour("timestamp") AS INTEGER) AS hour,
  CAST(minute("timestamp") AS INTEGER) AS minute, CAST(second("timestamp") AS INTEGER) AS second,
  dayname("timestamp") AS day_of_week, CAST(month("timestamp") AS INTEGER) AS month, CAST(year("timestamp") AS INTEGER) AS year,
  coalesce(dayofweek("timestamp") IN (0, 6), false) AS is_weekend,
  coalesce(epoch_us("timestamp"), -1) AS surrogate_key
FROM (SELECT DISTINCT "timestamp" FROM silver)
