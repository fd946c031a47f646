-- The bucket curves net of the benchmark.
SELECT horizon, bucket, holding_days, count(*) AS n, avg(excess) AS avg_excess, avg((excess > 0)::INT) AS beat_rate
FROM ${bucket_returns}
WHERE excess IS NOT NULL
GROUP BY ALL
