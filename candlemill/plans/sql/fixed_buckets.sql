-- Buckets by fixed cut-offs.
SELECT
    id, symbol, trade_date,
    if(buy_prob_ml_short >= 0.75, 'buy', if(buy_prob_ml_short < 0.2, 'sell', 'hold')) AS bucket_short,
    if(buy_prob_ml_medium >= 0.75, 'buy', if(buy_prob_ml_medium < 0.2, 'sell', 'hold')) AS bucket_medium,
    if(buy_prob_ml_long >= 0.75, 'buy', if(buy_prob_ml_long < 0.2, 'sell', 'hold')) AS bucket_long
FROM ${stocks}
