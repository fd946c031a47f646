-- The out-of-sample curve of all stocks.
SELECT holding_days, count(*) AS n, avg(forward_return) AS avg_return, avg((forward_return > 0)::INT) AS win_rate
FROM ${forward_return_grid}
GROUP BY ALL
