-- The stored bars, with null in place of NaN and infinities.
SELECT
    id, symbol, trade_date,
    if(isfinite(open_price), open_price, NULL) AS open_price,
    if(isfinite(close_price), close_price, NULL) AS close_price,
    if(isfinite(high_price), high_price, NULL) AS high_price,
    if(isfinite(low_price), low_price, NULL) AS low_price,
    volume,
    if(isfinite(buy_prob_ml_short), buy_prob_ml_short, NULL) AS buy_prob_ml_short,
    if(isfinite(buy_prob_ml_medium), buy_prob_ml_medium, NULL) AS buy_prob_ml_medium,
    if(isfinite(buy_prob_ml_long), buy_prob_ml_long, NULL) AS buy_prob_ml_long,
    ml_processed
FROM stock_data
