-- Each symbol's own bucket curves.
SELECT
    symbol, horizon, bucket, holding_days,
    count(*) AS n, avg(forward_return) AS avg_return, avg((forward_return > 0)::INT) AS win_rate
FROM ${symbol_buckets}
JOIN ${holding_returns} USING (id, symbol)
WHERE horizon <> 'medium' AND holding_days <= curve_rows AND rows_after >= curve_rows
GROUP BY ALL
