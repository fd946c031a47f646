-- The bars after pending ones took their first scores.
WITH merged AS (
    SELECT
        id, bar.symbol, bar.trade_date, update_id,
        coalesce(score.buy_prob_ml_short, bar.buy_prob_ml_short) AS buy_prob_ml_short,
        coalesce(score.buy_prob_ml_medium, bar.buy_prob_ml_medium) AS buy_prob_ml_medium,
        coalesce(score.buy_prob_ml_long, bar.buy_prob_ml_long) AS buy_prob_ml_long,
        ml_processed OR update_id IS NOT NULL AS ml_processed
    FROM ${bars} AS bar
    LEFT JOIN ${first_scores} AS score
        ON score.symbol = bar.symbol AND score.trade_date = bar.trade_date AND NOT ml_processed
)
SELECT
    id, symbol, trade_date, buy_prob_ml_short, buy_prob_ml_medium, buy_prob_ml_long,
    coalesce(buy_prob_ml_short >= 0.75, false) AS buy_ml_short,
    coalesce(buy_prob_ml_medium >= 0.75, false) AS buy_ml_medium,
    coalesce(buy_prob_ml_long >= 0.75, false) AS buy_ml_long,
    ml_processed, update_id
FROM merged
