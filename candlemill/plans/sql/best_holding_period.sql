-- Where the buy curves lead the baseline most.
WITH edges AS (
    SELECT
        horizon, measure, holding_days, buy.n,
        if(measure = 'win_rate', buy.win_rate, buy.avg_return) AS buy_value,
        if(measure = 'win_rate', baseline.win_rate, baseline.avg_return) AS baseline_value,
        buy_value - baseline_value AS edge
    FROM (SELECT *, unnest(['avg_return', 'win_rate']) AS measure FROM ${signal_performance}) AS buy
    JOIN ${baseline_curve} AS baseline USING (holding_days)
    WHERE bucket = 'buy'
), best AS (
    SELECT * FROM edges QUALIFY max(edge) OVER (PARTITION BY horizon, measure) - edge <= 1e-12
)
SELECT * FROM best QUALIFY holding_days = min(holding_days) OVER (PARTITION BY horizon, measure)
