-- The first stored bars, with their scores where all three exist.
SELECT
    symbol, trade_date, open_price, close_price, high_price, low_price, volume, id,
    if(has_scores, buy_prob_ml_short, NULL) AS buy_prob_ml_short,
    if(has_scores, buy_prob_ml_medium, NULL) AS buy_prob_ml_medium,
    if(has_scores, buy_prob_ml_long, NULL) AS buy_prob_ml_long,
    has_scores, n_set_aside
FROM (
    SELECT *, list_count([buy_prob_ml_short, buy_prob_ml_medium, buy_prob_ml_long]) = 3 AS has_scores
    FROM ${first_stored_bars}
)
