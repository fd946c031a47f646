-- The answers to the lookups.
SELECT
    request_id, id, trade_date::TEXT || 'T00:00:00' AS date_iso, bar.symbol, horizon,
    CASE horizon
        WHEN 'short' THEN buy_prob_ml_short WHEN 'medium' THEN buy_prob_ml_medium WHEN 'long' THEN buy_prob_ml_long
    END AS buy_prob,
    buy_prob >= 0.5 AS buy_signal
FROM ${dated_requests} AS request
JOIN ${bars} AS bar USING (trade_date)
WHERE buy_prob IS NOT NULL AND (coalesce(request.symbol, '') = '' OR upper(request.symbol) = bar.symbol)
