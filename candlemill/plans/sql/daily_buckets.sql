-- Each stock bar's bucket per horizon, by the cut-offs of its day.
WITH pool AS (
    SELECT * FROM ${stock_horizons}
), cutoffs AS (
    SELECT
        trade_date, horizon,
        quantile_cont(probability, 0.2e0) AS sell_cut, quantile_cont(probability, 0.8e0) AS buy_cut
    FROM pool
    GROUP BY trade_date, horizon
)
SELECT
    id, symbol, trade_date, horizon,
    if(probability >= buy_cut, 'buy', if(probability <= sell_cut, 'sell', 'hold')) AS bucket,
    sell_cut, buy_cut
FROM pool
JOIN cutoffs USING (trade_date, horizon)
