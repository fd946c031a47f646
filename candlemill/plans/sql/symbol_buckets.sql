-- Each out-of-sample stock bar's bucket per horizon, by the cut-offs of its symbol.
WITH pool AS (
    SELECT * FROM ${stock_horizons} WHERE trade_date >= DATE '2024-01-01'
), cutoffs AS (
    SELECT symbol, horizon, quantile_cont(probability, 0.2e0) AS sell_cut, quantile_cont(probability, 0.8e0) AS buy_cut
    FROM pool
    GROUP BY symbol, horizon
)
SELECT *, if(probability >= buy_cut, 'buy', if(probability <= sell_cut, 'sell', 'hold')) AS bucket
FROM pool
JOIN cutoffs USING (symbol, horizon)
