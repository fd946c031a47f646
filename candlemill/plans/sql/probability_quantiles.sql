-- The cut-offs of three periods.
SELECT
    period, horizon, count(probability) AS n,
    quantile_cont(probability, 0.2e0) AS sell_cut, quantile_cont(probability, 0.8e0) AS buy_cut
FROM (SELECT horizon, unnest(['all', '2023', 'eval']) AS period FROM ${horizons})
LEFT JOIN (
    SELECT horizon, probability, unnest(['all', if(year(trade_date) >= 2024, 'eval', year(trade_date)::TEXT)]) AS period
    FROM ${stock_horizons}
) USING (period, horizon)
GROUP BY period, horizon
