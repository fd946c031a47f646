-- The first scores that reach the buy threshold.
SELECT symbol, trade_date, horizon, buy_prob, update_id, scored_at, coalesce(web_domain, '') AS web_domain
FROM (
    SELECT
        *,
        unnest(['short', 'medium', 'long']) AS horizon,
        unnest([buy_prob_ml_short, buy_prob_ml_medium, buy_prob_ml_long]) AS buy_prob
    FROM ${first_scores}
)
LEFT JOIN symbol_domains USING (symbol)
WHERE buy_prob >= 0.75
