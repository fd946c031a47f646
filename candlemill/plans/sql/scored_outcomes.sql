-- Each stored probability with what followed.
SELECT
    horizon, trade_date, probability, forward_return, outperformed,
    forward_return IS NOT NULL AND spy_forward_return IS NOT NULL AS is_known
FROM ${stock_horizons}
JOIN ${outperform_labels} USING (id, trade_date, horizon)
WHERE probability IS NOT NULL
