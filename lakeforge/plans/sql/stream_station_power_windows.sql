-- uses telemetry_prelude
, batched AS (SELECT *, date_trunc('minute', arrival) AS batch FROM silver_b),
marks AS (
  SELECT batch, max(mx) OVER (ORDER BY batch ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL 10 MINUTE AS w
  FROM (SELECT batch, max("timestamp") AS mx FROM batched GROUP BY batch)
),
final AS (SELECT max("timestamp") - INTERVAL 10 MINUTE AS fw FROM silver_b),
rows_kept AS (
  SELECT station_id, power_kw, time_bucket(INTERVAL 10 MINUTE, "timestamp") AS ws, m.w
  FROM batched b JOIN marks m USING (batch) WHERE is_charging AND "timestamp" IS NOT NULL
)
SELECT station_id, ws AS window_start, ws + INTERVAL 10 MINUTE AS window_end, count(*) AS readings,
  avg(power_kw) AS avg_power_kw, max(power_kw) AS max_power_kw
FROM rows_kept, final
WHERE (w IS NULL OR ws + INTERVAL 10 MINUTE > w) AND ws + INTERVAL 10 MINUTE <= fw
GROUP BY station_id, ws
