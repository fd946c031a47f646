-- One row per stock bar and horizon, with that horizon's stored probability.
SELECT
    *,
    CASE horizon
        WHEN 'short' THEN buy_prob_ml_short WHEN 'medium' THEN buy_prob_ml_medium ELSE buy_prob_ml_long
    END AS probability
FROM ${stocks}, ${horizons}
