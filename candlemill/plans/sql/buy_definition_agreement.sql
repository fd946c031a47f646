-- The combinations of the four meanings of buy.
SELECT
    horizon,
    buy_signal AS rule_buy,
    coalesce(probability >= 0.5, false) AS lookup_buy,
    coalesce(probability >= 0.75, false) AS threshold_buy,
    bucket = 'buy' AS quantile_buy,
    count(*) AS n_rows, count(forward_return) AS n_returns, avg(forward_return) AS avg_return
FROM ${all_time_buckets}
JOIN ${outperform_labels} USING (id, horizon)
JOIN ${rule_signal} USING (id)
GROUP BY ALL
