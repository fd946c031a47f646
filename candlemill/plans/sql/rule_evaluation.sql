-- The rule's returns beside the benchmark's.
SELECT
    horizon,
    count(forward_return) FILTER (buy_signal) AS n_signals,
    avg(forward_return) FILTER (buy_signal) AS avg_signal_return,
    avg(spy_forward_return) AS avg_spy_return
FROM ${horizons}
LEFT JOIN ${outperform_labels} USING (horizon)
LEFT JOIN ${rule_signal} USING (id)
GROUP BY horizon
