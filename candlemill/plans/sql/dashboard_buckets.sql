-- Each line of the signal file with its bucket for the two horizons of the dashboard.
WITH pool AS (
    SELECT
        *,
        if(horizon = 'short', buy_prob_ml_short, buy_prob_ml_long) AS probability,
        row_number() OVER (PARTITION BY symbol, horizon ORDER BY trade_date DESC, line_no DESC) - 1 AS rows_after
    FROM ${load_dashboard_csv}, ${horizons}
    WHERE horizon <> 'medium'
), cutoffs AS (
    SELECT horizon, quantile_cont(probability, 0.2e0) AS sell_cut, quantile_cont(probability, 0.8e0) AS buy_cut
    FROM pool
    GROUP BY horizon
)
SELECT *, if(probability >= buy_cut, 'buy', if(probability <= sell_cut, 'sell', 'hold')) AS bucket
FROM pool
JOIN cutoffs USING (horizon)
