-- The untrimmed bucket curves, by the cut-offs from before each month.
WITH pool AS (
    SELECT *, date_trunc('month', trade_date) AS month_start FROM ${stock_horizons}
), cutoffs AS (
    SELECT
        months.month_start, horizon,
        quantile_cont(probability, 0.2e0) AS sell_cut, quantile_cont(probability, 0.8e0) AS buy_cut
    FROM (SELECT DISTINCT month_start FROM pool WHERE trade_date >= DATE '2024-01-01') AS months
    JOIN pool ON pool.trade_date < months.month_start
    GROUP BY ALL
)
SELECT
    horizon,
    if(probability >= buy_cut, 'buy', if(probability <= sell_cut, 'sell', 'hold')) AS bucket,
    holding_days, count(*) AS n, avg(forward_return) AS avg_return, avg((forward_return > 0)::INT) AS win_rate
FROM pool
LEFT JOIN cutoffs USING (month_start, horizon)
JOIN ${forward_return_grid} USING (id)
WHERE holding_days <= curve_rows
GROUP BY ALL
