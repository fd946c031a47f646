-- Each feature's mean and deviation in training and evaluation.
WITH features AS (
    SELECT trade_date, COLUMNS('^(close_price|volume|(sma|ema|macd|signal|momentum|volatility|rsi)_.*)')::DOUBLE
    FROM (SELECT 'a row even without bars') LEFT JOIN ${indicator_panel} ON true
), readings AS (
    SELECT
        feature,
        if(trade_date BETWEEN DATE '2021-01-01' AND DATE '2023-12-31', reading, NULL) AS in_training,
        if(trade_date >= DATE '2024-01-01', reading, NULL) AS in_evaluation
    FROM features
    UNPIVOT INCLUDE NULLS (reading FOR feature IN (COLUMNS(* EXCLUDE trade_date)))
)
SELECT
    feature,
    count(in_training) AS train_n, avg(in_training) AS train_mean, stddev_samp(in_training) AS train_stddev,
    count(in_evaluation) AS eval_n, avg(in_evaluation) AS eval_mean, stddev_samp(in_evaluation) AS eval_stddev,
    (eval_mean - train_mean) / nullif(train_stddev, 0) AS drift
FROM readings
GROUP BY feature
