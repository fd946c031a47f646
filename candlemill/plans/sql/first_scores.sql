-- The first complete score update of each symbol and day.
SELECT *
FROM score_updates
WHERE isfinite(buy_prob_ml_short) AND isfinite(buy_prob_ml_medium) AND isfinite(buy_prob_ml_long)
QUALIFY row_number() OVER (PARTITION BY symbol, trade_date ORDER BY update_id) = 1
