-- First arrivals with their first scores.
SELECT
    symbol, trade_date, close_price, volume, update_id, buy_prob_ml_short, buy_prob_ml_medium, buy_prob_ml_long,
    coalesce(buy_prob_ml_short >= 0.75, false) AS buy_ml_short,
    coalesce(buy_prob_ml_medium >= 0.75, false) AS buy_ml_medium,
    coalesce(buy_prob_ml_long >= 0.75, false) AS buy_ml_long
FROM ${dedup_first_arrival}
JOIN ${first_scores} USING (symbol, trade_date)
