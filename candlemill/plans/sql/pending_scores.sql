-- The pending bars that have a first score.
SELECT
    id, symbol, trade_date, score.buy_prob_ml_short, score.buy_prob_ml_medium, score.buy_prob_ml_long, update_id
FROM stock_data
JOIN ${first_scores} AS score USING (symbol, trade_date)
WHERE NOT ml_processed
