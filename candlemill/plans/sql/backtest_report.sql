-- The untrimmed bucket curves beside the benchmark's, over all history and over 2023.
WITH pool AS (
    SELECT *
    FROM (SELECT *, unnest(['all', year(trade_date)::TEXT]) AS period FROM ${stock_horizons})
    WHERE period IN ('all', '2023')
), cutoffs AS (
    SELECT period, horizon, quantile_cont(probability, 0.2e0) AS sell_cut, quantile_cont(probability, 0.8e0) AS buy_cut
    FROM pool
    GROUP BY ALL
), curves AS (
    SELECT
        period, horizon,
        if(probability >= buy_cut, 'buy', if(probability <= sell_cut, 'sell', 'hold')) AS curve,
        holding_days, count(*) AS n, avg(forward_return) AS avg_return, avg((forward_return > 0)::INT) AS win_rate
    FROM pool
    JOIN cutoffs USING (period, horizon)
    JOIN ${holding_returns} USING (id)
    WHERE holding_days <= curve_rows AND (period = 'all' OR year(outcome_date) = 2023)
    GROUP BY ALL
)
SELECT * FROM curves
UNION ALL
SELECT period, horizon, 'SPY', holding_days, n, avg_return, win_rate_all_rows
FROM ${benchmark_curves}
JOIN (SELECT period, horizon, max(holding_days) AS longest FROM curves GROUP BY ALL) USING (period)
WHERE holding_days <= longest
