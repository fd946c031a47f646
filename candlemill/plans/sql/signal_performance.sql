-- The out-of-sample bucket curves.
SELECT
    horizon, bucket, holding_days,
    count(*) AS n, avg(forward_return) AS avg_return, avg((forward_return > 0)::INT) AS win_rate
FROM ${bucket_returns}
GROUP BY ALL
