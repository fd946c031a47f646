-- Each stock bar's bucket per horizon, by the cut-offs of all history.
WITH pool AS (
    SELECT * FROM ${stock_horizons}
), cutoffs AS (
    SELECT horizon, quantile_cont(probability, 0.2e0) AS sell_cut, quantile_cont(probability, 0.8e0) AS buy_cut
    FROM pool
    GROUP BY horizon
)
SELECT *, if(probability >= buy_cut, 'buy', if(probability <= sell_cut, 'sell', 'hold')) AS bucket
FROM pool
JOIN cutoffs USING (horizon)
