-- The compounded one-row returns of the daily buckets.
WITH days AS (
    SELECT horizon, bucket, trade_date, count(*) AS n, avg(forward_return) AS day_return
    FROM ${daily_buckets}
    JOIN ${forward_return_grid} USING (id, trade_date)
    WHERE holding_days = 1
    GROUP BY ALL
), grown AS (
    SELECT *, product(1 + day_return) OVER (PARTITION BY horizon, bucket ORDER BY trade_date) AS growth FROM days
)
SELECT *, growth / greatest(1, max(growth) OVER (PARTITION BY horizon, bucket ORDER BY trade_date)) - 1 AS drawdown
FROM grown
