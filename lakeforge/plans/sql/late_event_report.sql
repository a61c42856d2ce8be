-- uses telemetry_prelude
, batched AS (SELECT *, date_trunc('minute', arrival) AS batch FROM silver_b),
marks AS (
  SELECT batch, max(mx) OVER (ORDER BY batch ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL 10 MINUTE AS w
  FROM (SELECT batch, max("timestamp") AS mx FROM batched GROUP BY batch)
)
SELECT vehicle_id, "timestamp", b.batch AS arrival_minute, m.w AS watermark,
  CAST(floor((epoch_us(b.batch) - epoch_us("timestamp")) / 1000000) AS BIGINT) AS lag_seconds
FROM batched b JOIN marks m USING (batch) WHERE "timestamp" <= m.w
