-- Buy flags.
SELECT
    id, symbol, trade_date,
    coalesce(buy_prob_ml_short >= 0.75, false) AS buy_ml_short,
    coalesce(buy_prob_ml_medium >= 0.75, false) AS buy_ml_medium,
    coalesce(buy_prob_ml_long >= 0.75, false) AS buy_ml_long
FROM ${stocks}
